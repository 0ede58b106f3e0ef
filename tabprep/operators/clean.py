"""Cleaning: projections, filters, deduplication, imputation, normalisation and rounding."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import (
    check_columns, floating_columns, missing, numeric_columns, text_columns,
)
from tabprep.functions.numeric import is_number, round_half_even
from tabprep.functions.text import strip_lower
from tabprep.operators.order_stats import exact_quantiles
from tabprep.operators.stages import MedianImputer, ModeImputer


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Remove the named columns; an unknown name is an error rather than silently ignored."""
    check_columns(df, columns)
    return df.drop(*columns)


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    check_columns(df, columns)
    return df.select(*columns)


def features_target(df: DataFrame, candidates=("survived", "price"), key: str = "row_id") -> DataFrame:
    """Rename the first candidate column present to ``target``, add a unique ``key`` column.

    The key is unique per row (repeats included) and needs no shuffle; the other columns are
    the features, unchanged, so features and target can be projected apart and rejoined.
    """
    target = next((c for c in candidates if c in df.columns), None)
    if target is None:
        raise ValueError(f"none of the target columns {list(candidates)} is present")
    features = [c for c in df.columns if c != target]
    return df.select(F.monotonically_increasing_id().alias(key), F.col(target).alias("target"), *features)


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is true; a null result counts as false, as in SQL, and the
    predicate is left bare so Spark can push it into the Parquet scan."""
    return df.where(predicate)


def drop_negative(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows whose numeric columns are all present and at least 0, as one conjunction."""
    cols = columns if columns is not None else numeric_columns(df)
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~missing(df, c) & (F.col(c) >= 0)
    return df.where(cond)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (null equals null, text compared exactly)."""
    return df.dropDuplicates()


def impute_median(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fill numeric gaps with each column's exact median; those columns become double."""
    cols = columns if columns is not None else numeric_columns(df)
    return MedianImputer(inputCols=cols).fit(df).transform(df)


def impute_from_column(df: DataFrame, target: str, source: str, name: str | None = None) -> DataFrame:
    """Fill ``target`` gaps with the median of **another** column ``source``.

    ``name`` keeps the original and writes the filled values to a new column instead.
    """
    median = exact_quantiles(df, [source], [0.5])[source][0]
    filled = F.coalesce(F.col(target).cast("double"), F.lit(median).cast("double"))
    return df.withColumn(name or target, filled)


def impute_mode(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fill text gaps with each column's most frequent value (smallest on ties)."""
    cols = columns if columns is not None else text_columns(df)
    return ModeImputer(inputCols=cols).fit(df).transform(df)


def normalize_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip surrounding Unicode white space and lower-case the text columns."""
    cols = set(columns if columns is not None else text_columns(df))
    return df.select(*[strip_lower(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def to_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with text columns as doubles; null stays null.

    Text that is not a decimal number, such as 22d or Infinity, fails the job with an error that
    names it; it never becomes null.
    """
    def convert(c: str) -> Column:
        value = F.col(c)
        wrong = F.raise_error(F.concat(F.lit(f"{c} is not a number: "), value)).cast("double")
        return F.when(value.isNull() | is_number(value), value.cast("double")).otherwise(wrong)

    return df.withColumns({c: convert(c) for c in columns})


def round_numeric(df: DataFrame, places: int = 2, columns: list[str] | None = None) -> DataFrame:
    """Round floating columns to ``places`` decimals, ties to even; integers are unchanged."""
    cols = set(columns if columns is not None else floating_columns(df))
    return df.select(*[round_half_even(F.col(c), places).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def clean_table(df: DataFrame, distinct: DataFrame | None = None) -> DataFrame:
    """Deduplicate, impute (medians and modes after deduplication), normalise text, drop negatives.

    The order matters: duplicates and modes are judged before text is normalised, and
    medians before negative rows go.  An all-null numeric column fails the job because it
    would otherwise remove every row.  ``distinct`` gives the table without repeated rows where it
    is stored already.
    """
    nums, texts = numeric_columns(df), text_columns(df)
    # Several fit passes read the deduplicated rows; keep them instead of re-shuffling.
    deduped = df.dropDuplicates().persist(StorageLevel.MEMORY_AND_DISK) if distinct is None else distinct
    imputed = deduped
    if nums:
        medians = MedianImputer(inputCols=nums).fit(deduped)
        empty = [c for c, m in medians.values().items() if m is None]
        if empty:
            raise ValueError(f"numeric column(s) {empty} hold no value; cleaning would drop every row")
        imputed = medians.transform(imputed)
    if texts:
        imputed = ModeImputer(inputCols=texts).fit(deduped).transform(imputed)
    return drop_negative(normalize_text(imputed, texts), nums)
