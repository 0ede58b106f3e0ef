"""Distributions and outliers: z-scores, IQR fences, box-plot and histogram data.

Fitted statistics (means, deviations, quartiles) are computed first and enter the row-level
plan as literals, so the row filters stay inside whole-stage code generation and need no join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import present
from tabprep.operators.order_stats import exact_quantiles
from tabprep.operators.profile import column_stats

FENCE_WIDTH = 1.5


def fences(q1: float | None, q3: float | None, width: float = FENCE_WIDTH):
    """(iqr, lower, upper) for the quartiles; all None when there are no values."""
    if q1 is None or q3 is None:
        return None, None, None
    iqr = q3 - q1
    return iqr, q1 - width * iqr, q3 + width * iqr


def below(df: DataFrame, column: str, bound: float, inclusive: bool = False) -> Column:
    """``column < bound`` (or <=) with the bound as a literal of the column's own type.

    For integer columns the bound becomes the exact integer threshold, so the comparison
    needs no cast and Spark can push it into the Parquet scan.
    """
    c = F.col(column)
    if isinstance(df.schema[column].dataType, T.IntegralType):
        limit = math.floor(bound) if inclusive else math.ceil(bound)
        return c <= F.lit(limit) if inclusive else c < F.lit(limit)
    return c <= F.lit(bound) if inclusive else c < F.lit(bound)


def above(df: DataFrame, column: str, bound: float, inclusive: bool = False) -> Column:
    """``column > bound`` (or >=) with a literal of the column's own type (see ``below``)."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, T.IntegralType):
        limit = math.ceil(bound) if inclusive else math.floor(bound)
        return c >= F.lit(limit) if inclusive else c > F.lit(limit)
    return c >= F.lit(bound) if inclusive else c > F.lit(bound)


def outside(df: DataFrame, column: str, lower: float, upper: float) -> Column:
    """Strictly outside [lower, upper]."""
    return below(df, column, lower) | above(df, column, upper)


def inside(df: DataFrame, column: str, lower: float, upper: float) -> Column:
    """Within [lower, upper], both ends included."""
    return above(df, column, lower, inclusive=True) & below(df, column, upper, inclusive=True)


def zscores(df: DataFrame, column: str, keep: list[str], name: str = "z") -> DataFrame:
    """``keep`` columns, the value and (x - mean) / population std; null when std is 0."""
    s = column_stats(df, [column])[column]
    mean, std = s["mean"], s["std_pop"]
    if mean is None or not std:
        z = F.lit(None).cast("double")
    else:
        z = F.when(present(df, column), (F.col(column) - F.lit(mean)) / F.lit(std))
    return df.select(*keep, column, z.alias(name))


def zscore_outliers(df: DataFrame, column: str, keep: list[str], threshold: float = 2.0) -> DataFrame:
    """Rows whose |z| is strictly above ``threshold``; null values never qualify.

    A value-range test, widened by a relative 1e-9 so no rounding can exclude a true outlier,
    goes first so the scan can skip data; the exact |z| test then decides.
    """
    s = column_stats(df, [column])[column]
    mean, std = s["mean"], s["std_pop"]
    if mean is None or not std:
        return zscores(df, column, keep).where(F.lit(False))
    reach = threshold * std * (1 - 1e-9)
    coarse = df.where(outside(df, column, mean - reach, mean + reach))
    z = (F.col(column) - F.lit(mean)) / F.lit(std)
    return coarse.select(*keep, column, z.alias("z")).where(F.abs(F.col("z")) > F.lit(threshold))


def iqr_bounds(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: q1, q3, iqr and the 1.5 IQR fences (nulls when no value)."""
    qs = exact_quantiles(df, columns, [0.25, 0.75])
    rows = [(c, q1, q3, *fences(q1, q3)) for c, (q1, q3) in ((c, qs[c]) for c in columns)]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, q1 double, q3 double, iqr double, lower double, upper double")


def iqr_outliers(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value lies strictly outside the fences; a value on a fence is not an outlier."""
    q1, q3 = exact_quantiles(df, [column], [0.25, 0.75])[column]
    _, lower, upper = fences(q1, q3)
    if lower is None:
        return df.where(F.lit(False))
    return df.where(present(df, column) & outside(df, column, lower, upper))


def remove_outliers(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows inside inclusive fences, column after column, refitting on the survivors.

    Each column's quartiles are computed over the rows kept so far; its fences then join the
    filter as literals, so the plan stays one flat filter however many columns there are.
    A null value fails the test and drops the row.
    """
    kept = df
    for c in columns:
        q1, q3 = exact_quantiles(kept, [c], [0.25, 0.75])[c]
        _, lower, upper = fences(q1, q3)
        if lower is None:
            kept = kept.where(F.lit(False))
            continue
        kept = kept.where(present(kept, c) & inside(kept, c, lower, upper))
    return kept


def box_summary(df: DataFrame, column: str) -> DataFrame:
    """Quartiles, whiskers (last values inside the fences) and the count beyond the whiskers."""
    q1, med, q3 = exact_quantiles(df, [column], [0.25, 0.5, 0.75])[column]
    _, lower, upper = fences(q1, q3)
    dtype = df.schema[column].dataType.simpleString()
    if lower is None:
        return df.sparkSession.createDataFrame(
            [(None, None, None, None, None, 0)],
            f"q1 double, median double, q3 double, low_whisker {dtype}, high_whisker {dtype}, outliers bigint")
    c = F.col(column)
    within = inside(df, column, lower, upper)
    # Nothing lies between a fence and its whisker, so "beyond the whiskers" is "outside the fences".
    return df.where(present(df, column)).agg(
        F.lit(q1).alias("q1"), F.lit(med).alias("median"), F.lit(q3).alias("q3"),
        F.min(F.when(within, c)).alias("low_whisker"), F.max(F.when(within, c)).alias("high_whisker"),
        F.count_if(~within).alias("outliers"))


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins [lo + (i-1)w, lo + iw) over min..max, the last one closed.

    A constant column is widened by 0.5 each way.  Every bin has a row, empty ones included;
    all counts come from one aggregation with one conditional count per bin.
    """
    s = column_stats(df, [column])[column]
    lo, hi = s["min"], s["max"]
    if lo is None:
        rows = [(i, None, None, 0) for i in range(1, bins + 1)]
        return df.sparkSession.createDataFrame(rows, "bin int, lower double, upper double, count bigint")
    lo, hi = float(lo), float(hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    edges = [lo + i * w for i in range(bins + 1)]
    x = F.col(column).cast("double")
    index = F.lit(1)
    for e in edges[1:-1]:
        index = index + F.when(x >= F.lit(e), 1).otherwise(0)
    counts = df.where(present(df, column)).agg(
        *[F.count_if(index == F.lit(i)).alias(f"b{i}") for i in range(1, bins + 1)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("bin"), F.lit(edges[i - 1]).alias("lower"),
                 F.lit(edges[i]).alias("upper"), F.col(f"b{i}").alias("count"))
        for i in range(1, bins + 1)])).alias("_b")).select("_b.*")


def scatter_density(df: DataFrame, x: str, y: str) -> DataFrame:
    """Row count per distinct (x, y) pair where both are present."""
    return (df.where(present(df, x) & present(df, y)).groupBy(x, y)
            .agg(F.count(F.lit(1)).alias("count")))


def outlier_report(df: DataFrame, columns: list[str], z_threshold: float = 2.0) -> DataFrame:
    """Per column: n, z-score outliers (|z| > threshold) and IQR outliers, in one final pass."""
    stats = column_stats(df, columns)
    qs = exact_quantiles(df, columns, [0.25, 0.75])
    aggs = []
    for c in columns:
        x = F.col(c)
        mean, std = stats[c]["mean"], stats[c]["std_pop"]
        z_hit = (F.abs((x - F.lit(mean)) / F.lit(std)) > F.lit(z_threshold)) if std else F.lit(False)
        _, lower, upper = fences(*qs[c])
        iqr_hit = outside(df, c, lower, upper) if lower is not None else F.lit(False)
        aggs += [F.count_if(present(df, c) & z_hit).alias(f"{c}__z"),
                 F.count_if(present(df, c) & iqr_hit).alias(f"{c}__iqr")]
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(stats[c]["n"]).cast("long").alias("n"),
                 F.col(f"{c}__z").alias("z_outliers"), F.col(f"{c}__iqr").alias("iqr_outliers"))
        for c in columns])).alias("_r")).select("_r.*")
