"""Loading the domain tables and giving rows their position in the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.operators.sizing import broadcast_if_small

DOMAIN_TABLES = ("passengers", "manifest_lines", "listings", "exam_results", "study_log")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections reach the Parquet scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_table_position(df: DataFrame, column: str = "_pos") -> DataFrame:
    """Append the row's 0-based position in table order (files by path, rows by file order).

    ``df`` must be a plain file scan.  Positions come from the scan's hidden file metadata:
    one small aggregation counts the rows of each file, and each row gets its file's offset
    plus its index inside the file, so no sort and no single-partition window touches rows.
    """
    meta = df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))
    counts = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per file: the running total is over file counts, not over table rows.
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    per_file = counts.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0))
                             .cast("long").alias("_offset"))
    return (meta.join(broadcast_if_small(per_file), "_file")
            .withColumn(column, F.col("_offset") + F.col("_row"))
            .drop("_file", "_row", "_offset"))
