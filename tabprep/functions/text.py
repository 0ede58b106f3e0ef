"""Text expressions: normalisation, title extraction and length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a value (Java regex with Unicode character classes),
# so tabs, no-break spaces and ideographic spaces are stripped as well as ASCII spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A space, one or more ASCII letters and a full stop; group 1 is the letters (an honorific title).
TITLE_PATTERN = r" ([A-Za-z]+)\."


def strip_lower(c: Column) -> Column:
    """Remove surrounding Unicode white space and lower-case; null stays null."""
    return F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))


def extract_title(name: Column) -> Column:
    """Letters of the first ' Letters.' match in ``name``; null when nothing matches."""
    return F.nullif(F.regexp_extract(name, TITLE_PATTERN, 1), F.lit(""))


def text_length(c: Column) -> Column:
    """Number of Unicode code points of the value rendered as text; null stays null."""
    return F.char_length(c.cast("string"))
