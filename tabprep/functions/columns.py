"""Schema helpers: which columns are numeric or text, and type names as Spark prints them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_numeric_type(dt: T.DataType) -> bool:
    """Integer, floating or decimal; booleans are not numeric."""
    return isinstance(dt, T.NumericType)


def is_text_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.VarcharType, T.CharType))


def is_floating_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_text_type(f.dataType)]


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_floating_type(f.dataType)]


def type_name(dt: T.DataType) -> str:
    """The engine's simple type name: bigint, double, string, timestamp, ..."""
    return dt.simpleString()


def column_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def missing(df: DataFrame, name: str) -> Column:
    """True where the value is null, or NaN in a floating column."""
    c = F.col(name)
    if is_floating_type(column_type(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    return ~missing(df, name)


def nan_as_null(df: DataFrame, name: str) -> Column:
    """The column with NaN replaced by null (other types unchanged)."""
    c = F.col(name)
    if is_floating_type(column_type(df, name)):
        return F.when(F.isnan(c), F.lit(None).cast(column_type(df, name))).otherwise(c)
    return c


def check_columns(df: DataFrame, names) -> None:
    """Raise when a named column is absent (Spark itself would ignore it in drop)."""
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise ValueError(f"unknown column(s) {unknown}; table has {df.columns}")
