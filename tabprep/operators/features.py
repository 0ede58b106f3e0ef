"""Derived features: family size, alone flag, title, ratios, lengths, log and binning.

All are built-in column expressions, so they fuse into the scan's generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import missing, numeric_columns
from tabprep.functions.numeric import safe_ratio
from tabprep.functions.text import extract_title, text_length
from tabprep.operators.profile import column_stats


def family_size(sib_sp: str = "sib_sp", parch: str = "parch"):
    """siblings/spouses + parents/children + 1; null if either is null."""
    return F.col(sib_sp) + F.col(parch) + F.lit(1)


def is_alone(sib_sp: str = "sib_sp", parch: str = "parch"):
    """1 when the family size is 1, else 0 (also 0 for an unknown family size)."""
    return F.when(family_size(sib_sp, parch) == 1, F.lit(1)).otherwise(F.lit(0)).cast("long")


def title(name: str = "name"):
    """Honorific title: letters of the first ' Letters.' in the name, else null."""
    return extract_title(F.col(name))


def ratio_feature(numerator: str, denominator: str, smoothing: float = 1.0):
    """numerator / (denominator + smoothing) as double; null instead of infinity."""
    return safe_ratio(F.col(numerator), F.col(denominator) + F.lit(smoothing))


def length_feature(column: str):
    """Code-point length of the value as text; null stays null."""
    return text_length(F.col(column))


def log1p_nonnegative(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """ln(1 + x) on each numeric column whose every value is present and at least 0.

    One aggregation decides which columns qualify; all numeric columns come back as double.
    """
    cols = columns if columns is not None else numeric_columns(df)
    if not cols:
        return df
    flags = df.agg(*[F.count_if(missing(df, c) | (F.col(c) < 0)).alias(c) for c in cols]).first()
    out = []
    for c in df.columns:
        if c in cols:
            x = F.col(c).cast("double")
            out.append((F.log1p(x) if flags[c] == 0 else x).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def equal_width_bins(df: DataFrame, column: str, labels=("Low", "Medium", "High"),
                     name: str = "category", extent=None) -> DataFrame:
    """Append ``name``: right-closed equal-width bins over min..max; constant -> middle label.

    ``extent`` gives a known (min, max) and saves the pass that would compute it.
    """
    if extent is None:
        s = column_stats(df, [column])[column]
        lo, hi = s["min"], s["max"]
    else:
        lo, hi = extent
    x = F.col(column)
    k = len(labels)
    if lo is None:
        label = F.lit(None).cast("string")
    elif lo == hi:
        label = F.when(x.isNotNull(), F.lit(labels[k // 2]))
    else:
        w = (float(hi) - float(lo)) / k
        label = None
        for i, lab in enumerate(labels[:-1]):
            edge = float(lo) + (i + 1) * w
            cond = x <= F.lit(edge)
            label = F.when(cond, F.lit(lab)) if label is None else label.when(cond, F.lit(lab))
        label = label.when(x.isNotNull(), F.lit(labels[-1]))
    return df.withColumn(name, label)


def polynomial_terms(columns: list[str], names: list[str] | None = None):
    """Degree-2 monomials with a constant: 1, each x, then x_i * x_j for i <= j, as doubles.

    ``names`` are short names for the inputs used to name the terms (default: the inputs).
    Returns a list of (term name, column expression) in that order.
    """
    names = names or columns
    xs = [F.col(c).cast("double") for c in columns]
    terms = [("c", F.lit(1.0))]
    terms += list(zip(names, xs))
    for i in range(len(columns)):
        for j in range(i, len(columns)):
            label = f"{names[i]}2" if i == j else f"{names[i]}{names[j]}"
            terms.append((label, xs[i] * xs[j]))
    return terms
