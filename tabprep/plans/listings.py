"""Jobs over the raw housing ``listings`` table (no key; ``price`` is the target)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import numeric_columns
from tabprep.operators import clean, features, outliers, profile, split, stats
from tabprep.operators.comparables import against_market, neighbour_median
from tabprep.operators.order_stats import group_extents, locate_ranks
from tabprep.sources.tables import load_table

TABLE = "listings"


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, TABLE)


def listings_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.schema_report(listings(spark, data_dir))


def listings_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.select_by_type(listings(spark, data_dir))


def listings_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(listings(spark, data_dir))


def listings_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_counts(listings(spark, data_dir))


def listings_features_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.features_target(listings(spark, data_dir))


def listings_without_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_negative(listings(spark, data_dir))


def distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.drop_duplicates(listings(spark, data_dir))


def listings_median_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.impute_median(listings(spark, data_dir))


def listings_mode_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.impute_mode(listings(spark, data_dir))


def listings_normalized_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.normalize_text(listings(spark, data_dir))


def cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_table(listings(spark, data_dir))


def listings_log1p(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.log1p_nonnegative(listings(spark, data_dir))


def price_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price labelled Low, Medium or High in three right-closed bins."""
    return features.equal_width_bins(listings(spark, data_dir).select("price"), "price")


def price_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    df = listings(spark, data_dir)
    return df.select("price", "area", features.ratio_feature("price", "area").alias("price_per_area"))


def listings_train_valid_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.train_valid_test_split(listings(spark, data_dir), 0.2, 0.25, 42)


def listings_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    df = listings(spark, data_dir)
    return outliers.iqr_bounds(df, numeric_columns(df))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.iqr_outliers(listings(spark, data_dir), "price")


def listings_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    df = listings(spark, data_dir)
    return outliers.remove_outliers(df, numeric_columns(df))


def price_area_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.medians(listings(spark, data_dir), ["price", "area"])


def comparable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned listing's price against the exact median of comparable homes.

    These have the same rooms, floors and furnishing and an area within a tenth of the home's.
    """
    alike = ["bedrooms", "bathrooms", "stories", "furnishingstatus"]
    homes = clean.clean_table(listings(spark, data_dir)).select("price", "area", *alike)
    return against_market(neighbour_median(homes, alike, "area", "price"), "price", "market_price")


# Reference SQL (DuckDB, tables as views by name) for the jobs above -----------------------------

_NUMERIC = ["price", "area", "bedrooms", "bathrooms", "stories", "parking"]
_TEXT = ["mainroad", "guestroom", "basement", "hotwaterheating", "airconditioning", "prefarea",
         "furnishingstatus"]
_ALL = ["price", "area", "bedrooms", "bathrooms", "stories", "mainroad", "guestroom", "basement",
        "hotwaterheating", "airconditioning", "parking", "prefarea", "furnishingstatus"]
# Unicode white space as Java's (?U)\s sees it, for engines whose \s is ASCII only.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _union(parts):
    return "\nUNION ALL\n".join(parts)


LISTINGS_SCHEMA_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
       is_nullable = 'YES' AS nullable
FROM information_schema.columns WHERE table_name = 'listings'
"""

LISTINGS_COLUMN_KINDS_SQL = _union(
    [f"SELECT '{c}' AS column_name, '{'numeric' if c in _NUMERIC else 'text'}' AS kind" for c in _ALL])

LISTINGS_DESCRIBE_SQL = _union([f"""
SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, STDDEV_SAMP({c}) AS std,
       CAST(MIN({c}) AS DOUBLE) AS min, QUANTILE_CONT({c}, 0.25) AS q1, QUANTILE_CONT({c}, 0.5) AS median,
       QUANTILE_CONT({c}, 0.75) AS q3, CAST(MAX({c}) AS DOUBLE) AS max
FROM listings""" for c in _NUMERIC])

LISTINGS_DISTINCT_COUNTS_SQL = _union(
    [f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS distinct_count FROM listings" for c in _ALL])

LISTINGS_WITHOUT_NEGATIVES_SQL = "SELECT * FROM listings WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND {c} >= 0" for c in _NUMERIC)

DISTINCT_LISTINGS_SQL = "SELECT DISTINCT * FROM listings"

LISTINGS_MEDIAN_FILLED_SQL = (
    "WITH m AS (SELECT " + ", ".join(f"QUANTILE_CONT({c}, 0.5) AS {c}" for c in _NUMERIC) + " FROM listings)\n"
    "SELECT " + ", ".join(
        f"COALESCE(CAST(l.{c} AS DOUBLE), m.{c}) AS {c}" if c in _NUMERIC else f"l.{c}" for c in _ALL)
    + " FROM listings l, m")

_MODES = "\n".join(
    f", mode_{c} AS (SELECT {c} AS v FROM listings WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY COUNT(*) DESC, {c} LIMIT 1)" for c in _TEXT)

LISTINGS_MODE_FILLED_SQL = (
    "WITH dummy AS (SELECT 1)" + _MODES + "\nSELECT " + ", ".join(
        f"COALESCE({c}, (SELECT v FROM mode_{c})) AS {c}" if c in _TEXT else c for c in _ALL)
    + " FROM listings")

LISTINGS_NORMALIZED_TEXT_SQL = "SELECT " + ", ".join(
    f"lower(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')) AS {c}" if c in _TEXT else c
    for c in _ALL) + " FROM listings"

CLEANED_LISTINGS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM listings),\n"
    "m AS (SELECT " + ", ".join(f"QUANTILE_CONT({c}, 0.5) AS {c}" for c in _NUMERIC) + " FROM d)"
    + "\n".join(f", mode_{c} AS (SELECT {c} AS v FROM d WHERE {c} IS NOT NULL GROUP BY {c} "
                f"ORDER BY COUNT(*) DESC, {c} LIMIT 1)" for c in _TEXT)
    + ",\nf AS (SELECT " + ", ".join(
        f"COALESCE(CAST(d.{c} AS DOUBLE), m.{c}) AS {c}" if c in _NUMERIC else
        f"lower(regexp_replace(COALESCE(d.{c}, (SELECT v FROM mode_{c})), '^{_WS}+|{_WS}+$', '', 'g')) AS {c}"
        for c in _ALL) + " FROM d, m)\n"
    "SELECT * FROM f WHERE " + " AND ".join(f"{c} >= 0" for c in _NUMERIC))

LISTINGS_LOG1P_SQL = (
    "WITH ok AS (SELECT " + ", ".join(
        f"COUNT(*) FILTER (WHERE {c} IS NULL OR {c} < 0) = 0 AS {c}" for c in _NUMERIC) + " FROM listings)\n"
    "SELECT " + ", ".join(
        f"CASE WHEN ok.{c} THEN LN(1 + CAST(l.{c} AS DOUBLE)) ELSE CAST(l.{c} AS DOUBLE) END AS {c}"
        if c in _NUMERIC else f"l.{c}" for c in _ALL) + " FROM listings l, ok")

PRICE_CATEGORIES_SQL = """
WITH r AS (SELECT MIN(price) AS lo, MAX(price) AS hi FROM listings)
SELECT price,
  CASE WHEN price IS NULL THEN NULL
       WHEN r.hi = r.lo THEN 'Medium'
       WHEN price <= r.lo + (r.hi - r.lo) / 3.0 THEN 'Low'
       WHEN price <= r.lo + 2 * ((r.hi - r.lo) / 3.0) THEN 'Medium'
       ELSE 'High' END AS category
FROM listings, r
"""

PRICE_PER_AREA_SQL = """
SELECT price, area, CASE WHEN area + 1 = 0 THEN NULL ELSE CAST(price AS DOUBLE) / (area + 1) END AS price_per_area
FROM listings
"""

LISTINGS_IQR_BOUNDS_SQL = _union([f"""
SELECT '{c}' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM (SELECT QUANTILE_CONT({c}, 0.25) AS q1, QUANTILE_CONT({c}, 0.75) AS q3 FROM listings)""" for c in _NUMERIC])

PRICE_OUTLIERS_SQL = """
WITH q AS (SELECT QUANTILE_CONT(price, 0.25) AS q1, QUANTILE_CONT(price, 0.75) AS q3 FROM listings)
SELECT l.* FROM listings l, q
WHERE l.price < q.q1 - 1.5 * (q.q3 - q.q1) OR l.price > q.q3 + 1.5 * (q.q3 - q.q1)
"""


def _remove_outliers_sql():
    steps, prev = [], "listings"
    for i, c in enumerate(_NUMERIC):
        steps.append(f"q{i} AS (SELECT QUANTILE_CONT({c}, 0.25) AS a, QUANTILE_CONT({c}, 0.75) AS b FROM {prev})")
        steps.append(f"s{i} AS (SELECT t.* FROM {prev} t, q{i} WHERE t.{c} BETWEEN q{i}.a - 1.5 * (q{i}.b - q{i}.a) "
                     f"AND q{i}.b + 1.5 * (q{i}.b - q{i}.a))")
        prev = f"s{i}"
    return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM {prev}"


LISTINGS_WITHOUT_OUTLIERS_SQL = _remove_outliers_sql()

PRICE_AREA_MEDIANS_SQL = """
SELECT 'price' AS column_name, QUANTILE_CONT(price, 0.5) AS median FROM listings
UNION ALL
SELECT 'area', QUANTILE_CONT(area, 0.5) FROM listings
"""


def price_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and mean price per furnishing status and air conditioning, cleaned listings.

    Medians per group come from one rank search over all groups at once.
    """
    cleaned = clean.clean_table(listings(spark, data_dir))
    keyed = cleaned.withColumn("_g", F.concat_ws("|", F.coalesce("furnishingstatus", F.lit("")),
                                                  F.coalesce("airconditioning", F.lit(""))))
    extents = group_extents(keyed, "price", "_g")
    wanted = {g: sorted({(n - 1) // 2, n // 2}) for g, (n, _, _) in extents.items()}
    hits = locate_ranks(keyed, "price", wanted, "_g", extents)
    medians = [(g, (float(hits[(g, (n - 1) // 2)].value) + float(hits[(g, n // 2)].value)) / 2)
               for g, (n, _, _) in extents.items()]
    median_df = spark.createDataFrame(medians, "_g string, median_price double")
    return (keyed.groupBy("_g", "furnishingstatus", "airconditioning")
            .agg(F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price"))
            .join(F.broadcast(median_df), "_g").drop("_g"))


PRICE_BY_GROUP_SQL = f"""
WITH c AS ({CLEANED_LISTINGS_SQL})
SELECT furnishingstatus, airconditioning, COUNT(*) AS listings, AVG(price) AS mean_price,
       QUANTILE_CONT(price, 0.5) AS median_price
FROM c GROUP BY 1, 2
"""

COMPARABLE_PRICES_SQL = f"""
WITH homes AS (SELECT row_number() OVER () AS home, * FROM ({CLEANED_LISTINGS_SQL})),
near AS (
  SELECT a.home, COUNT(b.home) AS comparables, QUANTILE_CONT(b.price, 0.5) AS market_price
  FROM homes a LEFT JOIN homes b
    ON a.home <> b.home AND a.bedrooms = b.bedrooms AND a.bathrooms = b.bathrooms AND a.stories = b.stories
   AND a.furnishingstatus IS NOT DISTINCT FROM b.furnishingstatus AND 10 * ABS(b.area - a.area) <= a.area
  GROUP BY a.home)
SELECT price, area, bedrooms, bathrooms, stories, furnishingstatus, comparables, market_price,
       price / NULLIF(market_price, 0) AS price_ratio
FROM homes JOIN near USING (home)
"""
