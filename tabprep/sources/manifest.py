"""Raw manifest CSV lines as they land: validation, typed parsing, quarantine and audit.

Each landed line is one row of text.  Parsing is done with Spark SQL functions, so it runs inside
the JVM on every executor: a line is split at its quotes, commas between quotes are set apart, and
the line is split at the other commas.  This takes lines of any length.  Typed columns come from
pattern checks followed by casts.  The twelve-column schema is declared; `column_types` tells
which types the values of each file would suggest.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.numeric import is_integer, is_number

# Declared passenger schema of a manifest file, in file order: (header name, column, type).
MANIFEST_FIELDS = [
    ("PassengerId", "passenger_id", T.LongType()),
    ("Survived", "survived", T.LongType()),
    ("Pclass", "pclass", T.LongType()),
    ("Name", "name", T.StringType()),
    ("Sex", "sex", T.StringType()),
    ("Age", "age", T.DoubleType()),
    ("SibSp", "sib_sp", T.LongType()),
    ("Parch", "parch", T.LongType()),
    ("Ticket", "ticket", T.StringType()),
    ("Fare", "fare", T.DoubleType()),
    ("Cabin", "cabin", T.StringType()),
    ("Embarked", "embarked", T.StringType()),
]

# Field texts read as missing, the common spreadsheet and dataframe spellings of "no value".
NULL_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "n/a", "<NA>", "#N/A",
               "#NA", "-NaN", "-nan", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN"]

TYPED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(name, dtype) for _, name, dtype in MANIFEST_FIELDS])


def clean_text(text: Column) -> Column:
    """The line without one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(text, r"\A\x{FEFF}", ""), r"\r\z", "")


def _inner(field: Column) -> Column:
    """A quoted field without its quotes, by position, so it may hold any character."""
    return field.substr(F.lit(2), F.length(field) - 2)


def _well_quoted(field: Column) -> Column:
    quoted = (field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
              & ~F.replace(_inner(field), F.lit('""'), F.lit("")).contains('"'))
    return ~field.contains('"') | quoted


def _value(field: Column) -> Column:
    """The field's value: unquoted, and null when it is a null token."""
    text = F.replace(_inner(field), F.lit('""'), F.lit('"'))
    for written, meant in reversed(_SET_APART):
        text = F.replace(text, F.lit(written), F.lit(meant))
    value = F.when(field.startswith('"'), text).otherwise(field)
    return F.when(~value.isin(NULL_TOKENS), value)


# How a comma between quotes, and the character that marks it, are written while a line is split.
_SET_APART = [("\x01m", "\x01"), ("\x01c", ",")]


def parse_fields(text: Column) -> Column:
    """Array of the raw fields of a clean line, quotes still on; null if quotes are unbalanced."""
    between = F.split(text, '"')

    def set_apart(part: Column, i: Column) -> Column:
        inside = part
        for written, meant in _SET_APART:
            inside = F.replace(inside, F.lit(meant), F.lit(written))
        return F.when(i % 2 == 1, inside).otherwise(part)

    fields = F.split(F.array_join(F.transform(between, set_apart), '"'), ",")
    return F.when(F.size(between) % 2 == 1, fields)


def with_parsed(df: DataFrame, text: str = "text") -> DataFrame:
    """Append _clean, _shape_ok, _fields (unquoted values, null tokens as null), _reason, _valid.

    A line is valid when it has exactly twelve well-quoted fields and its integer and number
    fields parse or are null tokens.  _reason names the first failing check.  The fields are
    unquoted by one array transform, so each line's text is split once.
    """
    out = (df.withColumn("_clean", clean_text(F.col(text)))
           .withColumn("_raw", parse_fields(F.col("_clean")))
           .withColumn("_shape_ok", F.coalesce((F.size("_raw") == len(MANIFEST_FIELDS))
                                               & F.forall("_raw", _well_quoted), F.lit(False)))
           .withColumn("_fields", F.when(F.col("_shape_ok"), F.transform("_raw", _value)))
           .drop("_raw"))
    reason = F.when(~F.col("_shape_ok"), F.lit("not twelve well-quoted fields"))
    for i, (header, _, dtype) in enumerate(MANIFEST_FIELDS):
        v = F.col("_fields")[i]
        if isinstance(dtype, T.LongType):
            reason = reason.when(v.isNotNull() & ~is_integer(v), F.lit(f"{header} is not an integer"))
        elif isinstance(dtype, T.DoubleType):
            reason = reason.when(v.isNotNull() & ~is_number(v), F.lit(f"{header} is not a number"))
    return out.withColumn("_reason", reason).withColumn("_valid", F.col("_reason").isNull())


def typed_columns() -> list[Column]:
    """The twelve typed passenger columns from _fields of a valid line."""
    return [F.col("_fields")[i].cast(dtype).alias(name)
            for i, (_, name, dtype) in enumerate(MANIFEST_FIELDS)]


def data_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no) that is not a header or empty line, with landed_at
    of its first landing; repeated landings of a file collapse to one."""
    first = (lines.groupBy("file_name", "line_no")
             .agg(F.min_by(F.struct("text", "landed_at"), F.struct("landed_at", "line_id")).alias("_first"))
             .select("file_name", "line_no", "_first.text", "_first.landed_at"))
    return first.where((F.col("line_no") != 1) & (clean_text(F.col("text")) != ""))


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine) for landed lines.

    Typed rows: one per valid data line and (file_name, line_no), the twelve fields typed,
    text kept as written.  Quarantine: file_name, line_no, text and reason of invalid lines.
    What both outputs need of a line is kept (memory and disk) so writing them parses once.
    """
    checked = with_parsed(data_lines(lines)).withColumn("_fields", F.when(F.col("_valid"), F.col("_fields")))
    parsed = checked.select("file_name", "line_no", *typed_columns(), F.col("_reason").alias("reason"),
                            F.when(F.col("_reason").isNotNull(), F.col("text")).alias("text"))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    typed = parsed.where("reason IS NULL").drop("reason", "text")
    quarantine = parsed.where("reason IS NOT NULL").select("file_name", "line_no", "text", "reason")
    return typed, quarantine


def file_audit(lines: DataFrame) -> DataFrame:
    """Per file: landings, distinct lines, data lines, valid and invalid, first and last landing.

    Two aggregations: per (file, line) first, then per file, so a file with very many lines
    is still summed across tasks.
    """
    per_line = (lines.groupBy("file_name", "line_no")
                .agg(F.count_if(F.col("line_no") == 1).alias("_landings"),
                     F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last"),
                     F.min_by("text", F.struct("landed_at", "line_id")).alias("text")))
    parsed = with_parsed(per_line)
    is_data = (F.col("line_no") != 1) & (F.col("_clean") != "")
    return parsed.groupBy("file_name").agg(
        F.sum("_landings").cast("long").alias("landings"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & F.col("_valid")).alias("valid"),
        F.count_if(is_data & ~F.col("_valid")).alias("invalid"),
        F.min("_first").alias("first_landed"),
        F.max("_last").alias("last_landed"))


def late_files(lines: DataFrame) -> DataFrame:
    """Files complete only days after the date in their name, with the passengers they bring.

    A file has landed when each of its lines has landed once; ``landed_at`` is UTC.  ``arrived_share`` tells how
    complete a day is after so many days: the passengers of all files at most that late, as a share
    of all.  Files with another kind of name or no real date in it are left out throughout.
    """
    per_line = lines.groupBy("file_name", "line_no").agg(
        F.min("landed_at").alias("_landed"), F.min_by("text", F.struct("landed_at", "line_id")).alias("text"))
    named = F.regexp_extract("file_name", r"\Amanifest_([0-9]{8})_[0-9]{7}\.csv\z", 1)
    file_day = F.regexp_replace(named, "(....)(..)(..)", "$1-$2-$3").try_cast("date")
    is_data = (F.col("line_no") != 1) & (F.col("_clean") != "") & F.col("_valid")
    files = (with_parsed(per_line).groupBy("file_name")
             .agg(F.max("_landed").cast("date").alias("landed_day"), F.count_if(is_data).alias("passengers"))
             .withColumn("file_day", file_day).where("file_day IS NOT NULL")
             .withColumn("days_late", F.datediff("landed_day", "file_day")))
    # One row per number of days: few, whatever the number of files.
    per_delay = files.groupBy("days_late").agg(F.sum("passengers").alias("_passengers"))
    share = F.try_divide(F.sum("_passengers").over(Window.orderBy("days_late")), F.sum("_passengers").over(Window.partitionBy()))
    arrived = per_delay.select("days_late", share.alias("arrived_share"))
    return files.where("days_late >= 1").join(F.broadcast(arrived), "days_late").select(
        "file_name", "file_day", "landed_day", "days_late", "passengers", "arrived_share")


def split_numbers(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines whose age and fare are numbers or missing, other values) of twelve-field data lines.

    The first has line_id, age and fare as text; the second has line_id,
    field and text of every value that is no number, so both together cover all lines.
    """
    parsed = (with_parsed(lines.where((F.col("line_no") != 1) & (clean_text(F.col("text")) != "")))
              .where("_shape_ok")
              .select("line_id", F.col("_fields")[5].alias("age"), F.col("_fields")[9].alias("fare")))
    bad = [F.col(c).isNotNull() & ~is_number(F.col(c)) for c in ("age", "fare")]
    values = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text"), b.alias("bad"))
                       for c, b in zip(("age", "fare"), bad, strict=True)])
    aside = parsed.select("line_id", F.inline(values)).where("bad").drop("bad")
    return parsed.where(~(bad[0] | bad[1])), aside


def column_types(lines: DataFrame) -> DataFrame:
    """Per file and column: the type its values suggest, and its values and nulls.

    Lines without exactly twelve well-quoted fields are left out.  A column is bigint if all values
    are integers, double if all are numbers or there is none, else string.
    """
    first = lines.groupBy("file_name", "line_no").agg(
        F.min_by("text", F.struct("landed_at", "line_id")).alias("text"))
    parsed = with_parsed(first)
    used = F.col("_shape_ok") & (F.col("line_no") != 1) & (F.col("_clean") != "")
    counts = []
    for i in range(len(MANIFEST_FIELDS)):
        value = F.when(used, F.col("_fields")[i])
        counts += [F.count(value).alias(f"n{i}"), F.count_if(is_integer(value)).alias(f"i{i}"),
                   F.count_if(is_number(value)).alias(f"d{i}")]
    files = parsed.groupBy("file_name").agg(F.count_if(used).alias("_rows"), *counts)

    def column(i: int, header: str) -> Column:
        n = F.col(f"n{i}")
        kind = (F.when((n > 0) & (F.col(f"i{i}") == n), "bigint").when(F.col(f"d{i}") == n, "double")
                .otherwise("string"))
        return F.struct(F.lit(i + 1).alias("position"), F.lit(header).alias("column_name"),
                        kind.alias("data_type"), n.alias("non_null"),
                        (F.col("_rows") - n).alias("null_count"))

    return files.select("file_name", F.inline(F.array(*[
        column(i, header) for i, (header, _, _) in enumerate(MANIFEST_FIELDS)])))


def typed_by_values(lines: DataFrame, types: DataFrame) -> DataFrame:
    """All lines that ``column_types`` read, as one table whose columns hold the values of every file."""
    kinds = {r["column_name"]: r for r in types.groupBy("column_name").agg(
        F.bool_or((F.col("data_type") == "string")).alias("text"),
        F.bool_and((F.col("data_type") == "bigint") | (F.col("non_null") == 0)).alias("whole"),
        F.sum("non_null").alias("values")).collect()}
    parsed = with_parsed(data_lines(lines)).where("_shape_ok")

    def cast(i: int, header: str, name: str) -> Column:
        kind = kinds.get(header)
        target = "double" if kind is None or not kind["values"] else \
            "string" if kind["text"] else "bigint" if kind["whole"] else "double"
        return F.col("_fields")[i].cast(target).alias(name)

    return parsed.select("file_name", "line_no", *[
        cast(i, header, name) for i, (header, name, _) in enumerate(MANIFEST_FIELDS)])
