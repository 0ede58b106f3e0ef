"""Approximate statistics for tables too large for exact ones, with stated error bounds.

Quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary; the returned value
is a data value whose rank is within n / accuracy of the exact rank).  Distinct counts use
Apache DataSketches HLL sketches (``hll_sketch_agg``), kept as one binary buffer per task and
merged; at lgK 18 the relative standard error is about 0.2%, so 2% is several deviations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import present
from tabprep.operators.outliers import fences, outside

# Rank error of approximate quantiles is at most n / QUANTILE_ACCURACY (0.0001 n).
QUANTILE_ACCURACY = 10_000
# log2 of the HLL sketch's register count (2^18 registers, about 0.2% relative error).
DISTINCT_LG_K = 18


def approx_quartiles(df: DataFrame, column: str) -> DataFrame:
    """One row: exact n of present values and approximate q1, median, q3."""
    x = F.when(present(df, column), F.col(column).cast("double"))
    qs = F.percentile_approx(x, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (df.agg(F.count(x).alias("n"), qs.alias("_q"))
            .select("n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def approx_distinct(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: estimated number of distinct non-null values."""
    wide = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), DISTINCT_LG_K)).alias(c)
                    for c in columns])
    return wide.unpivot([], columns, "column_name", "distinct_estimate")


def approx_iqr_outliers(df: DataFrame, column: str) -> DataFrame:
    """Approximate quartiles and fences, then the exact count of values strictly outside."""
    q = approx_quartiles(df, column).first()
    q1, q3 = q["q1"], q["q3"]
    _, lower, upper = fences(q1, q3)
    hit = F.lit(False) if lower is None else present(df, column) & outside(df, column, lower, upper)
    return df.agg(F.count_if(hit).alias("outliers")).select(
        F.lit(q1).cast("double").alias("q1"), F.lit(q3).cast("double").alias("q3"),
        F.lit(lower).cast("double").alias("lower"), F.lit(upper).cast("double").alias("upper"),
        "outliers")
