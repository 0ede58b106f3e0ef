"""Learning what homes are worth: models of several kinds, chosen on rows that none was fitted on."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import numeric_columns, text_columns
from tabprep.operators.clean import clean_table
from tabprep.operators.evaluate import regression_metrics
from tabprep.operators.outliers import remove_outliers
from tabprep.operators.split import train_valid_test_split
from tabprep.plans.listings import listings
from tabprep.session import fresh_path

TARGET = "price"


def preparation(df: DataFrame, target: str = TARGET) -> Pipeline:
    """Text columns as indicators and all columns but ``target`` as one vector.

    Missing and unseen text has an indicator of its own, so every row gets a prediction.
    """
    texts = text_columns(df)
    numbers = [c for c in numeric_columns(df) if c != target]
    codes, hot = [f"_{c}_code" for c in texts], [f"_{c}_hot" for c in texts]
    encode = [StringIndexer(inputCols=texts, outputCols=codes, handleInvalid="keep", stringOrderType="alphabetAsc"),
              OneHotEncoder(inputCols=codes, outputCols=hot, dropLast=False)] if texts else []
    return Pipeline(stages=[*encode, VectorAssembler(inputCols=[*numbers, *hot], outputCol="_features")])


def candidates(target: str = TARGET, seed: int = 42) -> dict:
    """Models to try by name: linear ones from unpenalised to sparse, and boosted trees of rising depth."""
    columns = {"labelCol": target, "featuresCol": "_features", "predictionCol": "predicted"}
    linear = {f"linear, penalty {p:g}": LinearRegression(regParam=p, elasticNetParam=0.5, **columns)
              for p in (0.0, 1_000.0, 30_000.0)}
    boosted = {f"boosted trees, depth {d}": GBTRegressor(maxDepth=d, maxIter=40, stepSize=0.15, seed=seed, **columns)
               for d in (2, 4)}
    return linear | boosted


def choose_model(train: DataFrame, valid: DataFrame, models: dict, target: str = TARGET) -> tuple[PipelineModel, dict]:
    """The model with the smallest mean squared error on ``valid``, with its preparation, and all errors.

    Only ``train`` rows are fitted.  Of equal errors the first model in ``models`` wins.
    """
    prepared = preparation(train, target).fit(train)
    rows = prepared.transform(train).select("_features", target).persist()
    judged = prepared.transform(valid).select("_features", target).persist()
    if rows.isEmpty():
        raise ValueError("no rows are left to learn from")
    fitted = {name: model.fit(rows) for name, model in models.items()}
    p = len(train.columns) - 1
    errors = {name: regression_metrics(model.transform(judged), target, "predicted", p).first()["mse"]
              for name, model in fitted.items()}
    rows.unpersist()
    judged.unpersist()
    return PipelineModel([*prepared.stages, fitted[min(errors, key=errors.get)]]), errors


def listing_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted prices of a fifth of the cleaned listings, by a model that never saw them.

    Under ``out_dir`` (default: a fresh shared folder) ``model`` holds the chosen model with its preparation,
    ``validation`` the mean squared error of every model tried, and ``quality`` the chosen one's measures
    on the rows returned.
    """
    out = out_dir or fresh_path(spark, "prices")
    cleaned = clean_table(listings(spark, data_dir))
    kept = remove_outliers(cleaned, numeric_columns(cleaned))
    parts = train_valid_test_split(kept).persist()
    train, valid, test = (parts.where(F.col("split") == s).drop("split") for s in ("train", "valid", "test"))
    model, errors = choose_model(train, valid, candidates())
    model.write().overwrite().save(f"{out}/model")
    spark.createDataFrame([(k, float(v)) for k, v in errors.items()], "model string, mse double") \
        .write.mode("overwrite").parquet(f"{out}/validation")
    priced = PipelineModel.load(f"{out}/model").transform(test).select(*test.columns, "predicted")
    priced.write.mode("overwrite").parquet(f"{out}/priced")
    parts.unpersist()
    priced = spark.read.parquet(f"{out}/priced")
    regression_metrics(priced, TARGET, "predicted", len(test.columns) - 1).write.mode("overwrite").parquet(f"{out}/quality")
    return priced
