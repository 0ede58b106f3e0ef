"""Exact medians over the neighbours of every row: a range join that never forms its pairs.

Rows are neighbours when their attributes are equal and one's size is within a share of the other's.
How many neighbours a row has can grow with the table, so no task holds them.  Equal rows are counted
once, and the counted cells are cut into slices of even length in the order of group and value.
Each slice tells how many of a row's neighbours it holds; the running total over the slices shows which
slice holds the middle ones, and only that slice looks them up.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.functions.numeric import safe_ratio
from tabprep.session import stored

# Cells of one slice: what a task sorts and searches at a time.
SLICE_CELLS = 20_000


def _range(sizes: np.ndarray, size: np.ndarray, within: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Where the neighbours of ``size`` begin and end in sorted ``sizes``.

    Both sides are multiplied by the denominator, so bounds such as a tenth are met exactly.
    """
    whole, part = within.denominator, within.numerator
    return (np.searchsorted(sizes * whole, size * (whole - part), "left"),
            np.searchsorted(sizes * whole, size * (whole + part), "right"))


def _neighbour_medians(cells: DataFrame, within: Fraction, slice_cells: int) -> DataFrame:
    """group, size, rows (in range, the row itself included) and middle (values by rank) per distinct size.

    ``cells`` has group, size, value and n.  ``middle`` has the ranks that are in the middle once
    any one row is taken out.
    """
    cut = max(1, -(-cells.count() // slice_cells))
    cells = stored(cells.repartitionByRange(cut, "group", "value", "size").withColumn("slice", F.spark_partition_id()))
    keys = ["group", "slice"]
    asked = cells.select("group", "size").distinct().join(cells.select(*keys).distinct(), "group")

    def count(asked: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("size")
        below = np.concatenate([[0], np.cumsum(cells["n"].to_numpy())])
        start, end = _range(cells["size"].to_numpy(), asked["size"].to_numpy(), within)
        return asked.assign(held=below[end] - below[start])

    def pick(asked: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("value")
        sizes, values, n = (cells[c].to_numpy() for c in ("size", "value", "n"))
        whole, part = within.denominator, within.numerator
        found = np.empty(len(asked))
        for size, places in asked.reset_index(drop=True).groupby("size").indices.items():
            near = (sizes * whole >= size * (whole - part)) & (sizes * whole <= size * (whole + part))
            ranks = asked["rank"].to_numpy()[places] - asked["before"].to_numpy()[places]
            found[places] = values[near][np.searchsorted(np.cumsum(n[near]), ranks, "right")]
        return asked[["group", "size", "rows", "rank"]].assign(value=found)

    by_slice = cells.toDF(*cells.columns).groupBy(*keys)  # renamed, as ``asked`` comes from the same table
    held = asked.groupBy(*keys).cogroup(by_slice).applyInPandas(count, "group string, size double, slice int, held long")
    home = Window.partitionBy("group", "size")
    held = (held.where("held > 0").withColumn("rows", F.sum("held").over(home))
            .withColumn("before", F.sum("held").over(home.orderBy("slice")) - F.col("held")))
    # Without the row itself rows - 1 neighbours are left; their middle ranks shift by at most one.
    ranks = F.sequence(F.expr("(rows - 2) div 2"), F.expr("(rows - 1) div 2 + 1"))
    wanted = (held.where("rows > 1").withColumn("rank", F.explode(ranks))
              .where("rank >= before AND rank < before + held AND rank < rows"))
    picked = wanted.groupBy(*keys).cogroup(by_slice).applyInPandas(
        pick, "group string, size double, rows long, rank long, value double")
    return picked.groupBy("group", "size").agg(
        F.first("rows").alias("rows"), F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("middle"))


def _without(own: Column, rank: Column) -> Column:
    """The value at ``rank`` among the neighbours once a row with value ``own`` is taken out."""
    return F.when(own <= F.col("_middle")[rank], F.col("_middle")[rank + 1]).otherwise(F.col("_middle")[rank])


def neighbour_median(df: DataFrame, attributes: list[str], size: str, value: str, within: str = "0.1",
                     count: str = "comparables", median: str = "market_price",
                     slice_cells: int = SLICE_CELLS) -> DataFrame:
    """``df`` with the number of other rows comparable to each row and the exact median of their values.

    Comparable rows have equal ``attributes`` (null equals null) and a size of at most the share
    ``within`` more or less than the row's own, bounds included.  A row is not its own neighbour,
    but a second equal row is.  The median of an even number is the mean of the middle two, and null for
    none.  Rows without a size or value have no neighbours and are none.
    """
    group = F.to_json(F.struct(*attributes), {"ignoreNullFields": "false"})
    s, v = F.col(size).cast("double"), F.col(value).cast("double")
    keyed = df.withColumns({"_group": group, "_size": s, "_value": v})
    known = keyed.where("_size IS NOT NULL AND NOT isnan(_size) AND _value IS NOT NULL AND NOT isnan(_value)")
    cells = (known.groupBy(F.col("_group").alias("group"), F.col("_size").alias("size"), F.col("_value").alias("value"))
             .agg(F.count("*").alias("n")))
    medians = _neighbour_medians(cells, Fraction(within), slice_cells).select(
        F.col("group").alias("_group"), F.col("size").alias("_size"), F.col("rows").alias("_rows"),
        F.col("middle").alias("_middle"))
    left = F.col("_rows") - 1
    low, high = F.floor((left - 1) / 2), F.floor(left / 2)
    own = F.col("_value")
    middle = (_without(own, low) + _without(own, high)) / 2
    return (keyed.join(medians, ["_group", "_size"], "left")
            .withColumn(count, F.when(own.isNull() | F.isnan(own), 0).otherwise(F.coalesce(left, F.lit(0))).cast("long"))
            .withColumn(median, F.when(F.col(count) > 0, middle))
            .select(*df.columns, count, median))


def against_market(df: DataFrame, value: str, market: str, ratio: str = "price_ratio") -> DataFrame:
    """``df`` with ``value`` as a multiple of the market's; null without a market or where it is 0."""
    return df.withColumn(ratio, safe_ratio(F.col(value), F.col(market)))
