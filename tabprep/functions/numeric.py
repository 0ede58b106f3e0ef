"""Numeric expressions that need care with nulls, NaN, ties and division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Machine epsilon of IEEE double precision, the floor for relative-error denominators.
DOUBLE_EPS = 2.220446049250313e-16

_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals, exact ties to the even digit, judged on the decimal value.

    The value is turned into its shortest decimal text and rounded as a decimal, so 0.125
    becomes 0.12 and 0.135 becomes 0.14 even though neither is exact in binary.  NaN,
    infinities and magnitudes of 1e15 or more are returned unchanged; null stays null.  Whole
    numbers need no text, except floats, whose shortest text can be another whole number.
    """
    # Beyond 1e15 a double has no digits below the second decimal left to round.
    untouched = F.isnan(c) | (F.abs(c) >= F.lit(1e15))
    rounded = F.bround(c.cast("string").cast("decimal(38,18)"), places).cast("double")
    whole = (F.typeof(c) != "float") & (c != 0) & (c == F.rint(c)) & F.lit(places >= 0)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(untouched | whole, c).otherwise(rounded)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when either is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def is_integer(value: Column) -> Column:
    """Whether a text is an integer that fits 64 bits."""
    return value.rlike(_INTEGER) & value.try_cast("long").isNotNull()


def is_number(value: Column) -> Column:
    """Whether a text is a decimal number: sign, digits with or without a point, exponent."""
    return value.rlike(_NUMBER)
