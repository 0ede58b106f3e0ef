"""CSV folders with a header: written by every task in parallel, read back with a schema.

The options make the round trip lossless: quotes are escaped by doubling, white space is
kept on write (Spark trims it by default), null is an empty field while an empty string is a
quoted empty field, NaN is written and read as ``NaN``, and values may span lines.  A text
value consisting of exactly one NUL character would read back as the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.numeric import is_integer, is_number

_COMMON = dict(header=True, sep=",", quote='"', escape='"', nullValue="", nanValue="NaN",
               encoding="UTF-8")
# The reader reports a quoted empty field as this marker (an unquoted one is null), and the
# marker is turned back into the empty string, so null and "" stay apart.
_EMPTY_MARK = "\u0000"


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as a header-bearing CSV folder (no index column), replacing ``path``.

    Files whose values span lines are read by one task each, so their size is limited.
    """
    (df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
     .options(**_COMMON, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
              lineSep="\n")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_tokens: list[str] | None = None, multi_line: bool = True) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` (or any header CSV).

    With a schema nothing is inferred and a malformed row fails the job instead of being
    dropped; without one, types are inferred.  Without ``multi_line``, values can't span lines and
    large files are split among tasks.  ``null_tokens`` lists texts that mean "missing"
    (such as NA, NaN, null): the fields are then read as text, the tokens become null, and the
    columns are cast to ``schema`` (an ANSI cast, so a value that does not fit fails the job), or
    without one to bigint or double where all values are integers or numbers.
    """
    if null_tokens is not None:
        return _read_with_tokens(spark, path, schema, null_tokens, multi_line)
    reader = spark.read.options(**_COMMON, multiLine=multi_line, ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False, emptyValue=_EMPTY_MARK)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST").option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def _read_with_tokens(spark: SparkSession, path: str, schema: T.StructType | None,
                      null_tokens: list[str], multi_line: bool) -> DataFrame:
    header = spark.read.options(**_COMMON).csv(path).columns if schema is None else schema.fieldNames()
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in header])
    text = read_csv(spark, path, as_text, multi_line=multi_line)
    text = text.select(*[F.when(~F.col(c).isin(null_tokens), F.col(c)).alias(c) for c in header])
    if schema is not None:
        return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    other = text.agg(*[F.count_if(F.col(c).isNotNull() & ~test(F.col(c))).alias(f"{kind}{i}")
                       for i, c in enumerate(header) for kind, test in (("whole", is_integer), ("number", is_number))]).first()
    kinds = ["bigint" if not other[f"whole{i}"] else "double" if not other[f"number{i}"] else "string"
             for i in range(len(header))]
    return text.select(*[F.col(c).cast(kind).alias(c) for c, kind in zip(header, kinds, strict=True)])
