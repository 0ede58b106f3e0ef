"""Jobs that bring the passenger table and the landed manifests together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.functions.columns import nan_as_null, text_columns
from tabprep.functions.text import strip_lower
from tabprep.plans.manifests import INGEST_MANIFESTS_SQL, manifest_lines
from tabprep.plans.passengers import passengers
from tabprep.session import fresh_path, stored
from tabprep.sources import manifest

FIELDS = [name for _, name, _ in manifest.MANIFEST_FIELDS]
NUMERIC = ["survived", "pclass", "age", "sib_sp", "parch", "fare"]
CATEGORIES = ["sex", "embarked"]


def manifest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column, how far the landed manifests are from the passenger table.

    Shares of nulls on both sides, and a distance of the values from 0 to 1: the largest gap
    between the cumulative shares of a numeric column, half the summed gaps between the shares of
    a text column's values.
    """
    old = passengers(spark, data_dir).dropDuplicates()
    new, _ = manifest.ingest(manifest_lines(spark, data_dir))

    def cells(df: DataFrame, side: str) -> DataFrame:
        values = [F.struct(F.lit(c).alias("column_name"),
                           (nan_as_null(df, c).cast("double") if c in NUMERIC else F.lit(None).cast("double"))
                           .alias("x"),
                           (F.lit(None).cast("string") if c in NUMERIC else F.col(c)).alias("text"))
                  for c in [*NUMERIC, *CATEGORIES]]
        return df.select(F.lit(side).alias("side"), F.inline(F.array(*values)))

    missing = F.col("x").isNull() & F.col("text").isNull()
    counts = stored(cells(old, "old").unionByName(cells(new, "new")).groupBy("column_name", "x", "text")
                    .agg(F.count_if(F.col("side") == "old").alias("old"),
                         F.count_if(F.col("side") == "new").alias("new")))
    totals = {r["column_name"]: r for r in counts.groupBy("column_name").agg(
        *[F.sum(F.when(missing == empty, F.col(side))).alias(f"{side}_{name}") for side in ("old", "new")
          for name, empty in (("null", True), ("value", False))]).collect()}

    gaps = _largest_gaps(counts.where(F.col("x").isNotNull()), totals)
    share = lambda side: F.col(side) / F.element_at(F.create_map(*[
        v for c in CATEGORIES if c in totals for v in (F.lit(c), F.lit(totals[c][f"{side}_value"]))]), F.col("column_name"))
    sided = [c for c in CATEGORIES if c in totals and totals[c]["old_value"] and totals[c]["new_value"]]
    if sided:
        gaps |= dict(counts.where(F.col("text").isNotNull() & F.col("column_name").isin(sided))
                     .groupBy("column_name").agg(F.sum(F.abs(share("old") - share("new"))) / 2).collect())

    def null_share(c: str, side: str) -> float | None:
        null, value = (totals[c][f"{side}_{k}"] or 0 for k in ("null", "value")) if c in totals else (0, 0)
        return null / (null + value) if null + value else None

    rows = [(c, null_share(c, "old"), null_share(c, "new"), gaps.get(c)) for c in [*NUMERIC, *CATEGORIES]]
    return spark.createDataFrame(rows, "column_name string, old_null_share double, new_null_share double, distance double")


def _largest_gaps(counts: DataFrame, totals: dict) -> dict[str, float]:
    """Per column the largest difference of cumulative shares, from rows (column_name, x, old, new).

    The values are range-partitioned.  Every partition sums up its own values; what lies before it
    is known from one row per partition and column.
    """
    placed = stored(counts.repartitionByRange("column_name", "x").withColumn("part", F.spark_partition_id()))
    sums = placed.groupBy("column_name", "part").agg(F.sum("old").alias("o"), F.sum("new").alias("n")).collect()
    before, running = [], {}
    for r in sorted(sums, key=lambda r: (r["column_name"], r["part"])):
        total = totals[r["column_name"]]
        if total["old_value"] and total["new_value"]:
            o, n = running.get(r["column_name"], (0, 0))
            before.append((r["column_name"], r["part"], o, n, total["old_value"], total["new_value"]))
            running[r["column_name"]] = o + r["o"], n + r["n"]
    if not before:
        return {}
    offsets = counts.sparkSession.createDataFrame(
        before, "column_name string, part int, o long, n long, old_total long, new_total long")
    so_far = Window.partitionBy("column_name", "part").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.abs((F.col("o") + F.sum("old").over(so_far)) / F.col("old_total")
                - (F.col("n") + F.sum("new").over(so_far)) / F.col("new_total"))
    found = placed.join(offsets, ["column_name", "part"]).withColumn("gap", gap)
    return dict(found.groupBy("column_name").agg(F.max("gap")).collect())


def merge_entries(entries: DataFrame) -> DataFrame:
    """One row per person and number: merged_id, the number kept, and on the person's first row its entry.

    The entries are shuffled once; all else follows from their order within a person.
    """
    entries = entries.select(*[nan_as_null(entries, c).alias(c) for c in entries.columns])
    texts = set(text_columns(entries))
    person = [(strip_lower(F.col(c)) if c in texts else F.col(c)).alias(f"_{c}") for c in FIELDS[1:]]
    # A digest of the fields stands for the person: it is shorter, and nulls equal nulls in it.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*person), {"ignoreNullFields": "false"}), 256))
    whole = Window.partitionBy("person")
    ordered = whole.orderBy(F.asc_nulls_last("passenger_id"), "source", "file_name", "line_no", *FIELDS[1:])
    placed = entries.withColumn("person", digest).select(
        "*", F.row_number().over(ordered).alias("place"), F.first("passenger_id").over(ordered).alias("kept_id"),
        F.lag("passenger_id").over(ordered).alias("earlier_id"))
    # Equal numbers stand together, so each counts where it comes first.
    merged_id = F.when(~F.col("passenger_id").eqNullSafe(F.col("earlier_id")), F.col("passenger_id"))
    numbers = placed.withColumn("merged_id", merged_id).select(
        "merged_id", "kept_id", F.when(F.col("place") == 1, F.struct(*FIELDS)).alias("first"),
        F.count("merged_id").over(whole).alias("id_count"), F.bool_or(F.col("source") == 0).over(whole).alias("in_passengers"),
        F.bool_or(F.col("source") == 1).over(whole).alias("in_manifests"))
    return numbers.where("merged_id IS NOT NULL OR first IS NOT NULL")


def passenger_register(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per person of the passenger table and the landed manifests.

    Entries are the same person if all fields but the number agree, text without case and
    surrounding white space.  The entry with the smallest number is kept as it is.  The table
    ``merged`` under ``out_dir`` (default: a fresh shared folder) leads from every number to the kept one.
    """
    old = passengers(spark, data_dir)
    new, _ = manifest.ingest(manifest_lines(spark, data_dir))
    entries = (old.select(*FIELDS, F.lit(0).alias("source"), F.lit("").alias("file_name"),
                          F.lit(0).cast("long").alias("line_no"))
               .unionByName(new.withColumn("source", F.lit(1)), allowMissingColumns=True))
    out = out_dir or fresh_path(spark, "register")
    merge_entries(entries).write.mode("overwrite").parquet(f"{out}/people")
    people = spark.read.parquet(f"{out}/people")
    people.where("merged_id IS NOT NULL").select("merged_id", "kept_id").write.mode("overwrite").parquet(f"{out}/merged")
    return people.where("first IS NOT NULL").select(
        *[F.col(f"first.{c}").alias(c) for c in FIELDS], "id_count", "in_passengers", "in_manifests")


# Reference SQL (DuckDB, tables as views by name) for the jobs above -----------------------------

_NORMAL = ", ".join(f"lower(regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))"
                    if c in ("name", "sex", "ticket", "cabin", "embarked") else c for c in FIELDS[1:])
_PLAIN = ", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" if c in ("age", "fare") else c for c in FIELDS)

PASSENGER_REGISTER_SQL = f"""
WITH ingested AS ({INGEST_MANIFESTS_SQL}),
entries AS (
  SELECT 0 AS source, '' AS file_name, 0 AS line_no, {_PLAIN} FROM passengers
  UNION ALL SELECT 1, file_name, line_no, {_PLAIN} FROM ingested),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY {_NORMAL} ORDER BY passenger_id NULLS LAST, source, file_name, line_no) AS place,
         count(DISTINCT passenger_id) OVER (PARTITION BY {_NORMAL}) AS id_count,
         bool_or(source = 0) OVER (PARTITION BY {_NORMAL}) AS in_passengers,
         bool_or(source = 1) OVER (PARTITION BY {_NORMAL}) AS in_manifests
  FROM entries)
SELECT {", ".join(FIELDS)}, id_count, in_passengers, in_manifests FROM placed WHERE place = 1
"""


def _drift_sql(c: str) -> str:
    side = lambda t: f"(SELECT {f'CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN {c} END' if c in NUMERIC else c} AS v FROM {t})"
    share = lambda t, test: f"(SELECT count(*) FILTER (WHERE {test}) / nullif(count(v), 0) FROM {side(t)} s)"
    values = f"(SELECT v FROM {side('o')} UNION SELECT v FROM {side('n')})"
    gap = f"abs({share('o', 's.v <= p.v')} - {share('n', 's.v <= p.v')})" if c in NUMERIC else \
        f"abs({share('o', 's.v = p.v')} - {share('n', 's.v = p.v')})"
    total = f"max({gap})" if c in NUMERIC else f"sum({gap}) / 2"
    nulls = lambda t: f"(SELECT count(*) FILTER (WHERE v IS NULL) / nullif(count(*), 0) FROM {side(t)})"
    return (f"SELECT '{c}' AS column_name, {nulls('o')} AS old_null_share, {nulls('n')} AS new_null_share, "
            f"(SELECT {total} FROM {values} p WHERE p.v IS NOT NULL) AS distance")


MANIFEST_DRIFT_SQL = (f"WITH o AS (SELECT DISTINCT * FROM passengers), n AS ({INGEST_MANIFESTS_SQL})\n"
                      + "\nUNION ALL ".join(map(_drift_sql, [*NUMERIC, *CATEGORIES])))
