"""Jobs that look at several domain tables at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.operators import profile
from tabprep.sources.tables import DOMAIN_TABLES, load_table


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of each domain table."""
    return profile.shape({t: load_table(spark, data_dir, t) for t in DOMAIN_TABLES})


def duplicate_rows_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row exactly, for the tables where repeats are expected."""
    names = ["passengers", "listings", "study_log"]
    return profile.duplicate_count({t: load_table(spark, data_dir, t) for t in names})


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column: counts, missing values, duplicate rows and type."""
    names = ["passengers", "listings"]
    return profile.quality_report({t: load_table(spark, data_dir, t) for t in names})


# Reference SQL (DuckDB, tables as views by name) for the jobs above -----------------------------

TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, "
    f"CAST((SELECT COUNT(*) FROM information_schema.columns WHERE table_name = '{t}') AS INTEGER) "
    f"AS column_count FROM {t}" for t in DOMAIN_TABLES)

DUPLICATE_ROWS_PER_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) "
    f"AS duplicate_rows" for t in ["passengers", "listings", "study_log"])


def _quality_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for name, dtype in columns:
        missing = f"({name} IS NULL OR isnan({name}))" if dtype == "double" else f"{name} IS NULL"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, (SELECT COUNT(*) FROM {table}) AS row_count, "
            f"CAST({len(columns)} AS INTEGER) AS column_count, "
            f"(SELECT COUNT(*) FILTER (WHERE {missing}) FROM {table}) AS null_count, "
            f"(SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) "
            f"AS duplicate_rows, '{dtype}' AS data_type")
    return "\nUNION ALL\n".join(parts)


_PASSENGER_TYPES = [("passenger_id", "bigint"), ("survived", "bigint"), ("pclass", "bigint"),
                    ("name", "string"), ("sex", "string"), ("age", "double"), ("sib_sp", "bigint"),
                    ("parch", "bigint"), ("ticket", "string"), ("fare", "double"), ("cabin", "string"),
                    ("embarked", "string")]
_LISTING_TYPES = [("price", "bigint"), ("area", "bigint"), ("bedrooms", "bigint"), ("bathrooms", "bigint"),
                  ("stories", "bigint"), ("mainroad", "string"), ("guestroom", "string"),
                  ("basement", "string"), ("hotwaterheating", "string"), ("airconditioning", "string"),
                  ("parking", "bigint"), ("prefarea", "string"), ("furnishingstatus", "string")]

RAW_QUALITY_REPORT_SQL = (_quality_sql("passengers", _PASSENGER_TYPES) + "\nUNION ALL\n"
                          + _quality_sql("listings", _LISTING_TYPES))
