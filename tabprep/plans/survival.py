"""Learning survival from the passenger table and scoring the landed manifests."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.text import TITLE_PATTERN
from tabprep.operators.split import stratified_split
from tabprep.operators.stages import MedianImputer
from tabprep.plans.manifests import manifest_lines
from tabprep.plans.passengers import passengers
from tabprep.session import fresh_path, written
from tabprep.sources import manifest

CATEGORIES = ["_sex", "_port", "_class", "_title"]
AMOUNTS = ["_age", "_log_fare"]
# Unknown ages are written as -1; fares are skewed, so their logarithm counts.
DERIVED = f"""
SELECT *, coalesce(nullif(lower(trim(sex)), ''), 'none') AS _sex,
       coalesce(nullif(lower(trim(embarked)), ''), 'none') AS _port,
       coalesce(cast(pclass AS string), 'none') AS _class,
       coalesce(nullif(regexp_extract(name, '{TITLE_PATTERN}', 1), ''), 'none') AS _title,
       CASE WHEN age >= 0 AND NOT isnan(age) THEN age END AS _age,
       CASE WHEN fare >= 0 AND NOT isnan(fare) THEN ln(1 + fare) END AS _log_fare,
       cast(coalesce(sib_sp, 0) + coalesce(parch, 0) AS double) AS _family,
       CASE WHEN sib_sp + parch > 0 THEN 0D ELSE 1D END AS _alone
FROM __THIS__"""


def survival_model() -> Pipeline:
    """Preparation and logistic regression in one: gaps, unseen values and all."""
    return Pipeline(stages=[
        SQLTransformer(statement=DERIVED.replace("\\", "\\\\")),
        MedianImputer(inputCols=AMOUNTS),
        StringIndexer(inputCols=CATEGORIES, outputCols=[f"{c}_code" for c in CATEGORIES], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_code" for c in CATEGORIES], outputCols=[f"{c}_hot" for c in CATEGORIES]),
        VectorAssembler(inputCols=AMOUNTS + ["_family", "_alone"] + [f"{c}_hot" for c in CATEGORIES],
                        outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="survived", probabilityCol="_probability",
                           rawPredictionCol="_raw", predictionCol="_class_predicted", regParam=0.001)])


def fit_survival(known: DataFrame) -> PipelineModel:
    """The fitted ``survival_model``; what it derives from each row is stored, so every later stage reads just that."""
    derive, *rest = survival_model().getStages()
    derived = derive.transform(known).select("survived", "_family", "_alone", *AMOUNTS, *CATEGORIES)
    return PipelineModel([derive, *Pipeline(stages=rest).fit(written(derived, "survival-features")).stages])


def survival_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chance of survival of every passenger in the landed manifests.

    The model learns from four fifths of the distinct passengers.  Under ``out_dir`` (default: a fresh
    shared folder) it is saved as ``model``, and ``quality`` holds its area under the ROC curve on the rest.
    """
    out = out_dir or fresh_path(spark, "survival")
    known = written(stratified_split(passengers(spark, data_dir).dropDuplicates(), "survived"), "known-passengers")
    fit_survival(known.where("split = 'train'")).write().overwrite().save(f"{out}/model")
    model = PipelineModel.load(f"{out}/model")
    judged = model.transform(known.where("split = 'test'"))
    area = BinaryClassificationEvaluator(rawPredictionCol="_raw", labelCol="survived").evaluate(judged)
    spark.createDataFrame([("area_under_roc", area)], "measure string, value double") \
        .write.mode("overwrite").parquet(f"{out}/quality")
    new, _ = manifest.ingest(manifest_lines(spark, data_dir))
    labels = new.select("*", F.col("survived").alias("_survived"))
    return model.transform(labels).select("file_name", "line_no", "passenger_id", F.col("_survived").alias("survived"),
                                          vector_to_array("_probability")[1].alias("probability"))
