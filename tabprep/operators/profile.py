"""Profiling: shape, schema, missing values, duplicates, frequencies and numeric summaries.

Whole-table statistics are computed in one aggregation per pass, with partial (map-side)
aggregation, so the shuffle carries one small row per task.  Only the per-column results,
bounded by the number of columns, reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import (
    is_numeric_type, is_text_type, missing, numeric_columns, present, type_name,
)
from tabprep.operators.order_stats import exact_quantiles
from tabprep.operators.ranking import rank_rows

QUARTILES = [0.25, 0.5, 0.75]
COPIES = "_copies"


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by``; a per-partition top-n, then one small merge."""
    return df.orderBy(*order_by).limit(n)


def shape(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count (every row) and column_count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).cast("int").alias("column_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, column_name, data_type, nullable."""
    rows = [(i + 1, f.name, type_name(f.dataType), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean")


def select_by_type(df: DataFrame) -> DataFrame:
    """Numeric (integer, floating, decimal) and text columns, in table order, with their kind."""
    rows = [(f.name, "numeric" if is_numeric_type(f.dataType) else "text")
            for f in df.schema.fields if is_numeric_type(f.dataType) or is_text_type(f.dataType)]
    return df.sparkSession.createDataFrame(rows, "column_name string, kind string")


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column with null_count; NaN counts as missing, blank text does not."""
    wide = df.agg(*[F.count_if(missing(df, c)).alias(c) for c in df.columns])
    return wide.unpivot([], df.columns, "column_name", "null_count")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (null equals null), with the number of its copies in ``COPIES``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def duplicate_rows(df: DataFrame, distinct: DataFrame | None = None) -> DataFrame:
    """One row: rows that repeat an earlier row in every column (null equals null).

    ``distinct`` gives the ``distinct_rows`` of the table where they are known already.
    """
    rows = distinct_rows(df) if distinct is None else distinct
    return rows.agg(F.coalesce(F.sum(F.col(COPIES) - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def duplicate_count(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and duplicate_rows."""
    parts = [duplicate_rows(df).select(F.lit(name).alias("table_name"), "duplicate_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(df: DataFrame, column: str, count_name: str = "row_count") -> DataFrame:
    """Frequency of each non-null value, with rank 1 for the most frequent (ties by value)."""
    counts = (df.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias(count_name)))
    return rank_rows(counts, [F.desc(count_name), F.asc(column)], "rank")


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column (text compared exactly)."""
    cols = columns or df.columns
    wide = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "distinct_count")


def column_stats(df: DataFrame, columns: list[str]) -> dict:
    """Per column, over present (non-null, non-NaN) values, in one aggregation.

    Keys: n, nulls, mean, std (sample), var (sample), std_pop, min, max.
    """
    if not columns:
        return {}
    keys = ["n", "nulls", "mean", "std", "var", "std_pop", "min", "max"]
    aggs = []
    for c in columns:
        x = F.when(present(df, c), F.col(c))
        aggs += [F.count(x), F.count_if(missing(df, c))]
        if is_numeric_type(df.schema[c].dataType):
            aggs += [F.avg(x), F.stddev_samp(x), F.var_samp(x), F.stddev_pop(x), F.min(x), F.max(x)]
        else:
            aggs += [F.lit(None)] * 6
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(columns):
        out[c] = dict(zip(keys, row[i * len(keys):(i + 1) * len(keys)]))
    return out


def describe(df: DataFrame) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, quartiles and max (nulls skipped)."""
    cols = numeric_columns(df)
    stats = column_stats(df, cols)
    qs = exact_quantiles(df, cols, QUARTILES)
    rows = []
    for c in cols:
        s = stats[c]
        rows.append((c, s["n"], _f(s["mean"]), _f(s["std"]), _f(s["min"]), *qs[c], _f(s["max"])))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, count bigint, mean double, std double, min double, q1 double, "
              "median double, q3 double, max double")


def quality_report(tables: dict[str, DataFrame], distinct: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per table and column: row and column counts, nulls, duplicate rows and type.

    ``distinct`` holds the ``distinct_rows`` of tables where they are known already.
    """
    rows = []
    spark: SparkSession | None = None
    for name, df in tables.items():
        spark = df.sparkSession
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(missing(df, c)).alias(f"_null_{i}") for i, c in enumerate(df.columns)]
                     ).first()
        dups = duplicate_rows(df, (distinct or {}).get(name)).first()["duplicate_rows"]
        for i, f in enumerate(df.schema.fields):
            rows.append((name, f.name, agg["_rows"], len(df.columns), agg[f"_null_{i}"], dups,
                         type_name(f.dataType)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, row_count bigint, column_count int, "
              "null_count bigint, duplicate_rows bigint, data_type string")


def profile_table(df: DataFrame) -> DataFrame:
    """Per column in table order: type, counts, and a numeric summary for numeric columns."""
    nums = numeric_columns(df)
    stats = column_stats(df, df.columns if df.columns else [])
    qs = exact_quantiles(df, nums, QUARTILES)
    total = stats[df.columns[0]]["n"] + stats[df.columns[0]]["nulls"] if df.columns else df.count()
    dups = duplicate_rows(df).first()["duplicate_rows"]
    rows = []
    for i, f in enumerate(df.schema.fields):
        s = stats[f.name]
        numeric = is_numeric_type(f.dataType)
        summary = ([_f(s["mean"]), _f(s["std"]), _f(s["min"]), *qs[f.name], _f(s["max"])]
                   if numeric else [None] * 7)
        rows.append((i + 1, f.name, type_name(f.dataType), total, dups, s["n"], s["nulls"], *summary))
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, row_count bigint, "
              "duplicate_rows bigint, non_null bigint, null_count bigint, mean double, std double, "
              "min double, q1 double, median double, q3 double, max double")


def _f(x):
    return None if x is None else float(x)

