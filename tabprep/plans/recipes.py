"""End-to-end recipes: statistics report, training-set preparation and generic preprocessing."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import nan_as_null, numeric_columns, present
from tabprep.operators import clean, encode, features, outliers, profile, split, stats
from tabprep.operators.order_stats import exact_quantiles
from tabprep.operators.stages import AffineScalerModel, LabelEncoder, StandardScaler
from tabprep.operators.transform import transform_table
from tabprep.session import fresh_path, written
from tabprep.sources.tables import load_table

FEATURES = ["study_hours", "attendance", "assignment_score"]


def statistics_report(df: DataFrame, column: str, features_: list[str], events: dict) -> DataFrame:
    """One row: summary of ``column``, its correlations, event shares and outlier counts.

    Passes: one summary aggregation, the exact quantile search, one mode search, and one
    final aggregation for correlations, probabilities and both outlier counts together.
    """
    summary = profile.column_stats(df, [column])
    s = summary[column]
    q1, med, q3 = exact_quantiles(df, [column], [0.25, 0.5, 0.75])[column]
    mode_value, _ = stats.modes(df, [column])[column]
    iqr, lower, upper = outliers.fences(q1, q3)
    x = F.col(column)
    aggs = [stats.pearson(F.col(f), x).alias(f"corr_{i}") for i, f in enumerate(features_)]
    aggs += [F.try_divide(F.count_if(F.coalesce(p, F.lit(False))).cast("double"),
                          F.count(F.lit(1)).cast("double")).alias(f"p_{i}") for i, p in enumerate(events.values())]
    z_hit = (F.abs((x - F.lit(s["mean"])) / F.lit(s["std_pop"])) > 2) if s["std_pop"] else F.lit(False)
    iqr_hit = outliers.outside(df, column, lower, upper) if lower is not None else F.lit(False)
    aggs += [F.count_if(present(df, column) & z_hit).alias("z_outliers"),
             F.count_if(present(df, column) & iqr_hit).alias("iqr_outliers")]
    r = df.agg(*aggs).first()
    dtype = df.schema[column].dataType.simpleString()
    row = (s["n"], s["mean"], med, mode_value, s["var"], s["std"], q1, q3, s["min"], s["max"],
           iqr, lower, upper, *[r[f"corr_{i}"] for i in range(len(features_))],
           *[r[f"p_{i}"] for i in range(len(events))], r["z_outliers"], r["iqr_outliers"])
    names = ([f"corr_{f}" for f in features_] + list(events))
    schema = (f"n bigint, mean double, median double, mode {dtype}, variance double, std double, "
              f"q1 double, q3 double, min {dtype}, max {dtype}, iqr double, lower_fence double, "
              f"upper_fence double, " + ", ".join(f"{n} double" for n in names)
              + ", z_outliers bigint, iqr_outliers bigint")
    return df.sparkSession.createDataFrame([row], schema)


def exam_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exam-score statistics, correlations with the three study features, shares, outliers."""
    df = load_table(spark, data_dir, "exam_results")
    out = statistics_report(df, "exam_score", FEATURES, {
        "p_pass": F.col("exam_score") >= 50, "p_80": F.col("exam_score") >= 80,
        "p_hours": F.col("study_hours") > 5})
    return out.withColumnsRenamed({"corr_study_hours": "corr_hours", "corr_attendance": "corr_attendance",
                                   "corr_assignment_score": "corr_assignment"})


# Training-set preparation ----------------------------------------------------------------------

PREPARED_COLUMNS = ["passenger_id", "survived", "pclass", "sex", "age", "sib_sp", "parch", "fare",
                    "embarked", "family_size", "is_alone", "title"]
SCALED = ["age", "fare", "family_size"]


def prepare_passengers(raw: DataFrame, seed: int = 42, test_fraction: float = 0.2,
                       out_dir: str | None = None) -> DataFrame:
    """Raw passengers to an encoded, imputed table with a stratified split and scaled columns.

    Repeats are dropped; NaN is null.  Missing ages take the median **fare** (this preparation's
    established fill rule, kept so prepared tables stay comparable), missing fares the median
    fare, missing ports the most frequent port.
    Family size, the alone flag and the title are derived; sex, port and title become codes
    in sorted order of their raw values.  The split keeps survival shares; age, fare and
    family size are scaled with statistics of the training rows only.  When ``out_dir`` is
    given, the unscaled table, the train and test features and targets (each with passenger_id), and
    the class counts per split are written there.
    """
    df = raw.select(*[nan_as_null(raw, c).alias(c) for c in raw.columns]).dropDuplicates()
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    fare_median = exact_quantiles(df, ["fare"], [0.5])["fare"][0]
    port = stats.modes(df, ["embarked"])["embarked"][0]
    filled = df.select(
        "passenger_id", "survived", "pclass", "sex",
        F.coalesce("age", F.lit(fare_median)).alias("age"), "sib_sp", "parch",
        F.coalesce("fare", F.lit(fare_median)).alias("fare"),
        F.coalesce("embarked", F.lit(port)).alias("embarked"),
        features.family_size().alias("family_size"), features.is_alone().alias("is_alone"),
        features.title().alias("title"))
    encoded = LabelEncoder(inputCols=["sex", "embarked", "title"]).fit(filled).transform(filled)
    encoded = encoded.select(*PREPARED_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    with_split = split.stratified_split(encoded, "survived", test_fraction, seed)
    with_split = with_split.persist(StorageLevel.MEMORY_AND_DISK)
    train = with_split.where(F.col("split") == "train")
    fitted = StandardScaler(inputCols=SCALED).fit(train).values()
    scaled = {f"{c}_scaled": fitted[c] for c in SCALED}
    copies = with_split.select("*", *[F.col(c).alias(f"{c}_scaled") for c in SCALED])
    result = AffineScalerModel(inputCols=list(scaled), fitted=scaled).transform(copies)
    if out_dir:
        result.write.mode("overwrite").parquet(f"{out_dir}/prepared")
        encoded.write.mode("overwrite").parquet(f"{out_dir}/clean")
        for side in ("train", "test"):
            part = result.where(F.col("split") == side)
            part.drop("survived", "split").write.mode("overwrite").parquet(f"{out_dir}/features_{side}")
            part.select("passenger_id", "survived").write.mode("overwrite").parquet(f"{out_dir}/target_{side}")
        (result.groupBy("split", "survived").agg(F.count(F.lit(1)).alias("row_count"))
         .write.mode("overwrite").parquet(f"{out_dir}/class_counts"))
        for cached in (df, encoded, with_split):
            cached.unpersist()
    return result


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the passengers table, writing every output to a fresh shared folder."""
    out = fresh_path(spark, "training-set")
    prepare_passengers(load_table(spark, data_dir, "passengers"), out_dir=out)
    return spark.read.parquet(f"{out}/prepared")


# Generic preprocessing --------------------------------------------------------------------------

def preprocess_table(df: DataFrame, out_dir: str | None = None, target_candidates=("survived", "price"),
                     seed: int = 42) -> DataFrame:
    """Quality report, clean, remove outliers, round, encode, transform and split one table.

    Returns the transformed table with a ``split`` column (train, valid or test; test is
    ceil(20%) of the rows, valid ceil(25%) of the rest).  With ``out_dir`` the quality report
    and the result are written there.

    Most steps look at a few columns several times.  So the distinct rows and the rounded rows are
    each written once to the shared folder, and these passes read their own columns only.
    """
    distinct = written(profile.distinct_rows(df), "distinct")
    report = profile.quality_report({"table": df}, {"table": distinct})
    cleaned = clean.clean_table(df, distinct.drop(profile.COPIES))
    kept = outliers.remove_outliers(cleaned, numeric_columns(cleaned))
    rounded = written(clean.round_numeric(kept, 2, numeric_columns(kept)), "rounded")
    encoded = encode.auto_encode(rounded)
    transformed = transform_table(encoded)
    result = split.train_valid_test_split(transformed, 0.2, 0.25, seed)
    if out_dir:
        report.write.mode("overwrite").parquet(f"{out_dir}/quality")
        result.write.mode("overwrite").parquet(f"{out_dir}/cleaned")
    return result


def preprocess_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "preprocessed-passengers")
    preprocess_table(load_table(spark, data_dir, "passengers"), out)
    return spark.read.parquet(f"{out}/cleaned")


def preprocess_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_path(spark, "preprocessed-listings")
    preprocess_table(load_table(spark, data_dir, "listings"), out)
    return spark.read.parquet(f"{out}/cleaned")


TRANSFORMED_COLUMNS = """table_name string, price double, area double, bedrooms double, bathrooms double,
stories double, mainroad string, guestroom string, basement string, hotwaterheating string,
airconditioning string, parking double, prefarea string, furnishingstatus string, passenger_id double,
survived double, pclass double, name string, sex string, age double, sib_sp double, parch double,
ticket string, fare double, cabin string, embarked string, price_per_area double, family_size double,
name_length int, category string"""


def transform_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and passengers, each through the transformation chain, one below the other.

    Columns that only the other table has are null.
    """
    listings, passengers = (
        transform_table(load_table(spark, data_dir, name)).withColumn("table_name", F.lit(name))
        for name in ("listings", "passengers"))
    both = listings.unionByName(passengers, allowMissingColumns=True)
    fields = [field.split() for field in TRANSFORMED_COLUMNS.split(",")]
    return both.select(*[F.col(name).cast(kind).alias(name) for name, kind in fields])


# Reference SQL (DuckDB, tables as views by name) for the jobs above -----------------------------

EXAM_STATISTICS_REPORT_SQL = """
WITH s AS (
  SELECT COUNT(exam_score) AS n, AVG(exam_score) AS mean, QUANTILE_CONT(exam_score, 0.5) AS median,
         VAR_SAMP(exam_score) AS variance, STDDEV_SAMP(exam_score) AS std, STDDEV_POP(exam_score) AS sd_pop,
         QUANTILE_CONT(exam_score, 0.25) AS q1, QUANTILE_CONT(exam_score, 0.75) AS q3,
         MIN(exam_score) AS min, MAX(exam_score) AS max FROM exam_results),
m AS (SELECT exam_score AS mode FROM exam_results WHERE exam_score IS NOT NULL GROUP BY exam_score
      ORDER BY COUNT(*) DESC, exam_score LIMIT 1),
c AS (
  SELECT CASE WHEN STDDEV_POP(CASE WHEN exam_score IS NOT NULL THEN study_hours END) > 0
               AND STDDEV_POP(CASE WHEN study_hours IS NOT NULL THEN exam_score END) > 0
              THEN CORR(study_hours, exam_score) END AS corr_hours,
         CASE WHEN STDDEV_POP(CASE WHEN exam_score IS NOT NULL THEN attendance END) > 0
               AND STDDEV_POP(CASE WHEN attendance IS NOT NULL THEN exam_score END) > 0
              THEN CORR(attendance, exam_score) END AS corr_attendance,
         CASE WHEN STDDEV_POP(CASE WHEN exam_score IS NOT NULL THEN assignment_score END) > 0
               AND STDDEV_POP(CASE WHEN assignment_score IS NOT NULL THEN exam_score END) > 0
              THEN CORR(assignment_score, exam_score) END AS corr_assignment,
         COUNT(*) FILTER (WHERE exam_score >= 50) / COUNT(*) AS p_pass,
         COUNT(*) FILTER (WHERE exam_score >= 80) / COUNT(*) AS p_80,
         COUNT(*) FILTER (WHERE study_hours > 5) / COUNT(*) AS p_hours
  FROM exam_results),
o AS (
  SELECT COUNT(*) FILTER (WHERE s.sd_pop > 0 AND ABS((exam_score - s.mean) / s.sd_pop) > 2) AS z_outliers,
         COUNT(*) FILTER (WHERE exam_score < s.q1 - 1.5 * (s.q3 - s.q1) OR exam_score > s.q3 + 1.5 * (s.q3 - s.q1))
           AS iqr_outliers
  FROM exam_results, s)
SELECT s.n, s.mean, s.median, m.mode, s.variance, s.std, s.q1, s.q3, s.min, s.max, s.q3 - s.q1 AS iqr,
       s.q1 - 1.5 * (s.q3 - s.q1) AS lower_fence, s.q3 + 1.5 * (s.q3 - s.q1) AS upper_fence,
       c.corr_hours, c.corr_attendance, c.corr_assignment, c.p_pass, c.p_80, c.p_hours,
       o.z_outliers, o.iqr_outliers
FROM s, m, c, o
"""
