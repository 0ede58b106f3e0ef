"""Jobs over the raw passenger manifest table ``passengers``.

Each job takes a Spark session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import nan_as_null
from tabprep.functions.text import strip_lower
from tabprep.operators import approx, clean, encode, features, profile, split
from tabprep.operators.stages import LabelEncoder
from tabprep.sources.csv import read_csv, write_csv
from tabprep.sources.tables import load_table
from tabprep.session import fresh_path

TABLE = "passengers"


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, TABLE)


def preview_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five passengers with the smallest passenger number, all columns."""
    return profile.preview(passengers(spark, data_dir), ["passenger_id"], 5)


def passenger_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column; NaN fares count as missing."""
    return profile.null_counts(passengers(spark, data_dir))


def embarked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each raw embarkation value, most frequent first."""
    return profile.value_counts(passengers(spark, data_dir), "embarked")


def survival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers per survival label, most frequent first."""
    return profile.value_counts(passengers(spark, data_dir), "survived")


def passenger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column type, missing values and numeric summary, with row and duplicate counts."""
    return profile.profile_table(passengers(spark, data_dir))


def drop_identity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers without cabin, ticket and name; an unknown column name fails the job."""
    return clean.drop_columns(passengers(spark, data_dir), ["cabin", "ticket", "name"])


def age_filled_with_fare_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages filled with the median fare, the training-set preparation's fill rule."""
    df = passengers(spark, data_dir)
    df = df.withColumn("fare", nan_as_null(df, "fare"))
    return clean.impute_from_column(df, "age", "fare", "age_filled").select("passenger_id", "age", "age_filled")


def rounded_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages and fares rounded to two places, ties to even."""
    return clean.round_numeric(passengers(spark, data_dir), 2)


def family_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return passengers(spark, data_dir).select("passenger_id", features.family_size().alias("family_size"))


def alone_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return passengers(spark, data_dir).select("passenger_id", features.is_alone().alias("is_alone"))


def passenger_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return passengers(spark, data_dir).select("passenger_id", features.title().alias("title"))


def name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return passengers(spark, data_dir).select("passenger_id", features.length_feature("name").alias("name_length"))


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of titles among distinct passengers, most frequent first."""
    titled = passengers(spark, data_dir).dropDuplicates().select(features.title().alias("title"))
    return profile.value_counts(titled, "title")


def sex_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sex values replaced by their position among the sorted distinct raw values."""
    df = passengers(spark, data_dir).select("passenger_id", "sex", F.col("sex").alias("sex_code"))
    return LabelEncoder(inputCols=["sex_code"]).fit(df).transform(df)


def random_split_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passenger row with split = test (exactly ceil(20%)) or train, seed 42."""
    return split.random_split(passengers(spark, data_dir), 0.2, 42)


def stratified_split_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passenger row with a test/train split that keeps survival shares."""
    out = split.stratified_split(passengers(spark, data_dir), "survived", 0.2, 42)
    return out.select("passenger_id", "survived", "split")


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers written as a CSV folder under the shared folder and read back by schema."""
    df = passengers(spark, data_dir)
    path = fresh_path(spark, "passengers-csv")
    write_csv(df, path)
    return read_csv(spark, path, df.schema)


def fare_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quartiles within 0.001 n ranks, and the exact fare count."""
    return approx.approx_quartiles(passengers(spark, data_dir), "fare")


def ticket_name_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tickets and names, within 2%."""
    return approx.approx_distinct(passengers(spark, data_dir), ["ticket", "name"])


def fare_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare outliers counted exactly against fences from approximate quartiles."""
    return approx.approx_iqr_outliers(passengers(spark, data_dir), "fare")



def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text column of the distinct passengers as features: one row per feature that is 1.

    Gaps take the column's most frequent value and text is normalised first.
    """
    df = passengers(spark, data_dir).dropDuplicates()
    return encode.feature_rows(clean.normalize_text(clean.impute_mode(df)), "passenger_id")


def ticket_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each passenger's party, everyone on the same ticket: size, fare per head, others' survival."""
    df = passengers(spark, data_dir).dropDuplicates()
    parties = df.groupBy("ticket").agg(F.count("*").alias("party_size"), F.sum("survived").alias("_survived"))
    others = F.try_divide(F.col("_survived") - F.col("survived"), F.col("party_size") - 1)
    return df.join(parties, "ticket").select(
        "passenger_id", "ticket", "party_size",
        (nan_as_null(df, "fare") / F.col("party_size")).alias("fare_per_head"),
        others.cast("double").alias("companions_survived"))


# Reference SQL (DuckDB, tables as views by name) for the jobs above -----------------------------

_COLUMNS = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sib_sp", "parch", "ticket",
            "fare", "cabin", "embarked"]
_FLOATING = ["age", "fare"]
_NUMERIC = ["passenger_id", "survived", "pclass", "age", "sib_sp", "parch", "fare"]
_TITLE = r"NULLIF(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '')"


def _missing(c):
    return f"({c} IS NULL OR isnan({c}))" if c in _FLOATING else f"{c} IS NULL"


def _union(parts):
    return "\nUNION ALL\n".join(parts)


PREVIEW_PASSENGERS_SQL = "SELECT * FROM passengers ORDER BY passenger_id LIMIT 5"

PASSENGER_NULL_COUNTS_SQL = _union(
    [f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {_missing(c)}) AS null_count FROM passengers"
     for c in _COLUMNS])


def _ranked_counts(expr: str, name: str, source: str) -> str:
    return f"""
SELECT {name}, row_count, CAST(ROW_NUMBER() OVER (ORDER BY row_count DESC, {name}) AS INTEGER) AS rank
FROM (SELECT {expr} AS {name}, COUNT(*) AS row_count FROM {source} WHERE {expr} IS NOT NULL GROUP BY 1)"""


EMBARKED_COUNTS_SQL = _ranked_counts("embarked", "embarked", "passengers")
SURVIVAL_COUNTS_SQL = _ranked_counts("survived", "survived", "passengers")
TITLE_COUNTS_SQL = _ranked_counts(_TITLE, "title", "(SELECT DISTINCT * FROM passengers)")

PASSENGER_PROFILE_SQL = (
    "WITH t AS (SELECT COUNT(*) AS n FROM passengers),\n"
    "d AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM passengers))\n" + _union([f"""
SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name,
       '{'bigint' if c in _NUMERIC and c not in _FLOATING else 'double' if c in _FLOATING else 'string'}' AS data_type,
       (SELECT n FROM t) AS row_count, (SELECT n FROM t) - (SELECT n FROM d) AS duplicate_rows,
       COUNT(*) FILTER (WHERE NOT {_missing(c)}) AS non_null, COUNT(*) FILTER (WHERE {_missing(c)}) AS null_count,
       {f"AVG(x) AS mean, STDDEV_SAMP(x) AS std, MIN(x) AS min, QUANTILE_CONT(x, 0.25) AS q1, "
        f"QUANTILE_CONT(x, 0.5) AS median, QUANTILE_CONT(x, 0.75) AS q3, MAX(x) AS max"
        if c in _NUMERIC else
        "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, "
        "CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3, "
        "CAST(NULL AS DOUBLE) AS max"}
FROM (SELECT {c}, {f"CASE WHEN NOT {_missing(c)} THEN CAST({c} AS DOUBLE) END" if c in _NUMERIC else "NULL"} AS x
      FROM passengers)""" for i, c in enumerate(_COLUMNS)]))

DROP_IDENTITY_COLUMNS_SQL = "SELECT * EXCLUDE (cabin, ticket, name) FROM passengers"

AGE_FILLED_WITH_FARE_MEDIAN_SQL = """
WITH m AS (SELECT QUANTILE_CONT(fare, 0.5) AS m FROM passengers WHERE fare IS NOT NULL AND NOT isnan(fare))
SELECT passenger_id, age, COALESCE(age, m.m) AS age_filled FROM passengers, m
"""


def _half_even(c: str) -> str:
    d = f"(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38, 12)) * 100)"
    return (f"CASE WHEN {c} IS NULL OR isnan({c}) OR abs({c}) >= 1e15 THEN {c} "
            f"WHEN abs({d} - trunc({d})) = 0.5 THEN CAST((trunc({d}) + CASE WHEN trunc({d}) % 2 = 0 THEN 0 "
            f"ELSE sign({d}) END) / 100 AS DOUBLE) ELSE CAST(round({d}) / 100 AS DOUBLE) END")


ROUNDED_PASSENGERS_SQL = "SELECT " + ", ".join(
    f"{_half_even(c)} AS {c}" if c in _FLOATING else c for c in _COLUMNS) + " FROM passengers"

FAMILY_SIZES_SQL = "SELECT passenger_id, sib_sp + parch + 1 AS family_size FROM passengers"
ALONE_FLAGS_SQL = ("SELECT passenger_id, CAST(CASE WHEN sib_sp + parch + 1 = 1 THEN 1 ELSE 0 END AS BIGINT) "
                   "AS is_alone FROM passengers")
PASSENGER_TITLES_SQL = f"SELECT passenger_id, {_TITLE} AS title FROM passengers"
NAME_LENGTHS_SQL = "SELECT passenger_id, CAST(length(name) AS INTEGER) AS name_length FROM passengers"

SEX_CODES_SQL = """
WITH levels AS (SELECT sex, ROW_NUMBER() OVER (ORDER BY sex) - 1 AS code
                FROM (SELECT DISTINCT sex FROM passengers WHERE sex IS NOT NULL))
SELECT p.passenger_id, p.sex, l.code AS sex_code FROM passengers p LEFT JOIN levels l ON p.sex = l.sex
"""

CSV_ROUND_TRIP_SQL = "SELECT * FROM passengers"


def survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival share per ticket class and normalised sex among distinct passengers."""
    distinct = passengers(spark, data_dir).dropDuplicates()
    return (distinct.groupBy("pclass", strip_lower(F.col("sex")).alias("sex"))
            .agg(F.count(F.lit(1)).alias("passengers"), F.sum("survived").cast("long").alias("survivors"),
                 F.avg(F.col("survived").cast("double")).alias("survival_rate")))


# Unicode white space as Java's (?U)\s sees it, for engines whose \s is ASCII only.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

SURVIVAL_RATES_SQL = f"""
SELECT pclass, lower(regexp_replace(sex, '^{_WS}+|{_WS}+$', '', 'g')) AS sex, COUNT(*) AS passengers,
       CAST(SUM(survived) AS BIGINT) AS survivors, AVG(CAST(survived AS DOUBLE)) AS survival_rate
FROM (SELECT DISTINCT * FROM passengers) GROUP BY 1, 2
"""

PASSENGER_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT * FROM passengers),
raw AS (UNPIVOT (SELECT passenger_id, name, sex, ticket, coalesce(cabin, chr(1)) AS cabin,
                        coalesce(embarked, chr(1)) AS embarked FROM
                 (SELECT passenger_id, name, coalesce(sex, chr(1)) AS sex, ticket, cabin, embarked FROM d))
        ON name, sex, ticket, cabin, embarked INTO NAME c VALUE v),
modes AS (SELECT c, v AS mode FROM raw WHERE v <> chr(1) GROUP BY c, v
          QUALIFY row_number() OVER (PARTITION BY c ORDER BY count(*) DESC, v) = 1),
filled AS (SELECT passenger_id, c,
                  lower(regexp_replace(CASE WHEN v = chr(1) THEN mode ELSE v END,
                                       '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS v
           FROM raw JOIN modes USING (c)),
levels AS (SELECT c, min(v) AS first, count(DISTINCT v) AS n FROM filled GROUP BY c)
SELECT passenger_id, CASE WHEN n = 2 THEN c ELSE c || '_' || v END AS feature
FROM filled JOIN levels USING (c) WHERE v <> first
"""

TICKET_COMPANIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM passengers)
SELECT passenger_id, ticket, count(*) OVER t AS party_size,
       CASE WHEN NOT isnan(fare) THEN fare END / count(*) OVER t AS fare_per_head,
       CASE WHEN count(*) OVER t > 1 THEN (sum(survived) OVER t - survived) / (count(*) OVER t - 1) END
         AS companions_survived
FROM d WINDOW t AS (PARTITION BY ticket)
"""
