"""The generic transformation chain of a cleaned table.

Numeric columns: median imputation, then standard, min-max and robust scaling in that
order, then log(1 + x) where every value is non-negative.  Then derived features where their
inputs exist (price per area, family size, name length) and three equal-width bins of the
first numeric column.

The three scalers are affine and increasing, so their chain has one simple outcome: the distance
from the median over the interquartile range.  One quantile search and one summary of the imputed
values fit it; only columns with gaps are searched again once these are filled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import missing, numeric_columns, present
from tabprep.operators.features import equal_width_bins, length_feature
from tabprep.operators.order_stats import exact_quantiles
from tabprep.operators.profile import column_stats


def scale_of(stats: dict, quartiles: list) -> float | None:
    """What standard, min-max and robust scaling together divide by: q3 - q1, or the range if
    that is 0, or 1 for a constant; None when the column has no value."""
    if stats["min"] is None:
        return None
    q1, _, q3 = quartiles
    return (q3 - q1) or float(stats["max"]) - float(stats["min"]) or 1.0


def transform_table(df: DataFrame, first_numeric: str | None = None) -> DataFrame:
    """Impute, scale (standard, min-max, robust), log-transform, derive features and bin.

    Numeric columns come back as doubles; one without any value stays null.
    """
    nums = numeric_columns(df)
    quartiles = exact_quantiles(df, nums, [0.25, 0.5, 0.75])
    imputed = df.select(*[
        F.coalesce(F.when(present(df, c), F.col(c).cast("double")), F.lit(quartiles[c][1]).cast("double")).alias(c)
        if c in nums else F.col(c) for c in df.columns])
    stats = column_stats(imputed, nums)
    gaps = df.agg(*[F.count_if(missing(df, c)).alias(c) for c in nums]).first() if nums else {}
    quartiles |= exact_quantiles(imputed, [c for c in nums if gaps[c]], [0.25, 0.5, 0.75])
    scales = {c: scale_of(stats[c], quartiles[c]) for c in nums}
    out, ranges = {}, {}
    for c in nums:
        if scales[c] is None:
            continue
        median = quartiles[c][1]
        scaled = (F.col(c) - F.lit(median)) / F.lit(scales[c])
        # Every scaled value is at least 0 exactly when the minimum is the median.
        nonnegative = float(stats[c]["min"]) == median
        out[c] = F.log1p(scaled) if nonnegative else scaled
        # The map is increasing, so the transformed range is the image of the fitted range.
        image = [(float(v) - median) / scales[c] for v in (stats[c]["min"], stats[c]["max"])]
        ranges[c] = [math.log1p(v) for v in image] if nonnegative else image
    derived = {}
    value = lambda c: out.get(c, F.col(c))
    if {"price", "area"} <= out.keys():
        # area + 1 is 0 where the area is one scale below its median; rounding must not hide that.
        no_area = F.col("area") - F.lit(quartiles["area"][1]) == F.lit(-scales["area"])
        derived["price_per_area"] = F.when(~no_area, F.try_divide(value("price"), value("area") + 1))
    if {"sib_sp", "parch"} <= set(nums):
        derived["family_size"] = value("sib_sp") + value("parch") + 1
    if "name" in df.columns:
        derived["name_length"] = length_feature("name")
    result = imputed.select(*[out[c].alias(c) if c in out else F.col(c) for c in df.columns],
                            *[e.alias(c) for c, e in derived.items()])
    first = first_numeric or (nums[0] if nums else None)
    if first is not None:
        result = equal_width_bins(result, first, name="category", extent=ranges.get(first, (None, None)))
    return result
