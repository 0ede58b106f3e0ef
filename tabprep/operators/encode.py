"""Encoding text columns without a limit on their levels.

A column with two levels becomes one 0/1 feature.  A column with more gets an indicator per level
but the first; since at most one of them is 1 in a row, a row keeps just the names of its features
that are 1.  This needs the smallest and largest level of a column, never the list of all levels,
and has the same form for three levels and for a billion.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import text_columns


class Levels(NamedTuple):
    """First and last level of a text column, and whether there are others."""

    first: str | None
    last: str | None
    more: bool

    @property
    def constant(self) -> bool:
        return self.first == self.last


def column_levels(df: DataFrame, columns: list[str]) -> dict[str, Levels]:
    """Levels per column: two aggregations that keep a few values per column."""
    if not columns:
        return {}
    ends = df.agg(*[f(c).alias(f"{name}_{i}") for i, c in enumerate(columns)
                    for name, f in (("low", F.min), ("high", F.max))]).first()
    between = [F.count_if((F.col(c) != F.lit(ends[f"low_{i}"])) & (F.col(c) != F.lit(ends[f"high_{i}"])))
               for i, c in enumerate(columns)]
    inner = df.agg(*between).first()
    return {c: Levels(ends[f"low_{i}"], ends[f"high_{i}"], inner[i] > 0) for i, c in enumerate(columns)}


def _feature(column: str, levels: Levels) -> Column:
    """The name of the column's feature that is 1, or null."""
    name = F.concat(F.lit(f"{column}_"), F.col(column)) if levels.more else F.lit(column)
    return F.when(F.col(column) != F.lit(levels.first), name)


def feature_rows(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """One row (``key``, feature) per feature that is 1; what has no row is 0."""
    levels = column_levels(df, columns or text_columns(df))
    used = [_feature(c, own) for c, own in levels.items() if not own.constant]
    features = F.array_compact(F.array(*used)) if used else F.array().cast("array<string>")
    return df.select(key, F.explode(features).alias("feature"))


def auto_encode(df: DataFrame, name: str = "indicators") -> DataFrame:
    """``df`` with its text columns encoded.

    Two-level columns become 0/1 codes in sorted order, null staying null.  The others leave the
    table; column ``name`` lists, for each row, the features ``<column>_<level>`` that are 1.  The
    first level, null and constant columns have no feature.
    """
    levels = column_levels(df, text_columns(df))
    coded = {c for c, own in levels.items() if not own.constant and not own.more}
    out = [(F.col(c) != F.lit(levels[c].first)).cast("long").alias(c) if c in coded else F.col(c)
           for c in df.columns if c not in levels or c in coded]
    many = [_feature(c, own) for c, own in levels.items() if own.more]
    return df.select(*out, F.array_compact(F.array(*many)).alias(name)) if many else df.select(*out)
