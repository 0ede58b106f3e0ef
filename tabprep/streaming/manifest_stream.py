"""Continuous ingestion of landed manifest lines with Structured Streaming.

The landed-lines table is read as a file stream.  Every micro-batch keeps the lines that no earlier
one had: their keys (file_name, line_no) are remembered in a table beside the output, for good, so
a file may land again after any time and lines may arrive in any order.  The key table is
partitioned by the date in the file's name; a batch reads only the partitions of its own files.
Outputs and keys are written under the batch id with overwrite, and a replayed batch ignores its
own earlier keys, so a restart neither loses nor doubles a line.

Two jobs share the parsing of ``tabprep.sources.manifest``:
* ingestion appends typed passenger rows and quarantines invalid lines;
* quality adds each new line, once, to the counts of the UTC day of its first landing.  If an earlier
  landing of a line arrives in a later batch, the line moves to that day with the text it had then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.plans.manifests import INGEST_MANIFESTS_SQL, MANIFEST_DAILY_QUALITY_SQL, TABLE
from tabprep.session import fresh_path
from tabprep.sources import manifest

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])
MICROS_PER_DAY = 86_400_000_000


def _exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(at) and (not folder or store.getFileStatus(at).isDirectory())


def read_lines_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The landed lines at ``source`` as a stream with the declared schema.

    ``source`` is a folder of Parquet files, in any subfolder, or one file; new files are picked up
    as they appear.
    """
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _exists(spark, source, folder=True):
        return reader.option("recursiveFileLookup", True).parquet(source)
    folder, _, name = source.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def new_lines(batch: DataFrame, seen_dir: str, batch_id: int, corrections: bool = False) -> DataFrame:
    """The batch's lines that no earlier batch had, each (file_name, line_no) once, first landing.

    Their keys are added to the table at ``seen_dir``.  With ``corrections``, times and texts are kept
    there too, and lines that landed before the first landing known so far are returned as well,
    with that one as known_at and known_text (null for new lines).  The result is persisted.
    """
    spark = batch.sparkSession
    group = F.coalesce(F.regexp_extract("file_name", "[0-9]{8}", 0), F.lit(""))
    firsts = (batch.groupBy("file_name", "line_no")
              .agg(F.min("landed_at").alias("landed_at"),
                   F.min_by("text", F.struct("landed_at", "line_id")).alias("text"))
              .withColumn("file_date", F.concat(F.lit("d"), group)).persist())
    places = [f"{seen_dir}/file_date={r[0]}" for r in firsts.select("file_date").distinct().collect()]
    known = [p for p in places if _exists(spark, p)]
    new = firsts
    if known:
        seen = (spark.read.schema("file_name string, line_no long, landed_at timestamp, text string, file_date string, batch long")
                .option("basePath", seen_dir).parquet(*known).where(F.col("batch") < batch_id))
        if corrections:
            first = seen.groupBy("file_name", "line_no").agg(
                F.min("landed_at").alias("known_at"), F.min_by("text", "landed_at").alias("known_text"),
                F.lit(True).alias("known"))
            new = (firsts.join(first, ["file_name", "line_no"], "left")
                   .where(F.col("known").isNull() | (F.col("landed_at") < F.col("known_at"))).drop("known"))
        else:
            new = firsts.join(seen.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    elif corrections:
        new = firsts.withColumns({"known_at": F.lit(None).cast("timestamp"), "known_text": F.lit(None).cast("string")})
    new = new.persist()
    (new.select("file_name", "line_no", *(["landed_at", "text"] if corrections else []), "file_date",
                F.lit(batch_id).cast("long").alias("batch"))
     .repartition("file_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_date", "batch").parquet(seen_dir))
    firsts.unpersist()
    return new


def _parsed_data_lines(lines: DataFrame) -> DataFrame:
    return manifest.with_parsed(lines.where(
        (F.col("line_no") != 1) & (manifest.clean_text(F.col("text")) != "")))


def _start(spark: SparkSession, source: str, write: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, max_files: int | None):
    writer = (read_lines_stream(spark, source, max_files).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return writer.trigger(**trigger).start()


def start_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                 available_now: bool = True, max_files: int | None = None):
    """Start (or resume) the ingestion stream; returns the StreamingQuery."""
    def write(batch: DataFrame, batch_id: int) -> None:
        new = new_lines(batch, f"{out_dir}/seen", batch_id)
        parsed = _parsed_data_lines(new).persist()
        (parsed.where("_valid").select("file_name", "line_no", *manifest.typed_columns())
         .write.mode("overwrite").parquet(f"{out_dir}/passengers/batch={batch_id}"))
        (parsed.where(~F.col("_valid"))
         .select("file_name", "line_no", "text", F.col("_reason").alias("reason"))
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}"))
        parsed.unpersist()
        new.unpersist()

    return _start(spark, source, write, checkpoint, available_now, max_files)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """All typed rows written so far (every batch folder)."""
    typed = spark.read.schema(manifest.TYPED_SCHEMA).parquet(f"{out_dir}/passengers")
    return typed.select(*manifest.TYPED_SCHEMA.fieldNames())


def start_quality(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                  available_now: bool = True, max_files: int | None = None):
    """Start (or resume) the per-day quality counts; each batch writes the counts it adds."""
    def write(batch: DataFrame, batch_id: int) -> None:
        new = new_lines(batch, f"{out_dir}/seen", batch_id, corrections=True)
        # A line that moves to an earlier day is taken off the counts it was in.
        changes = new.select("line_no", "text", "landed_at", F.lit(1).alias("change")).unionByName(
            new.where("known_at IS NOT NULL")
            .select("line_no", F.col("known_text").alias("text"), F.col("known_at").alias("landed_at"), F.lit(-1).alias("change")))
        day = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / MICROS_PER_DAY).cast("int"))
        valid = F.col("_valid")
        field = {name: F.col("_fields")[i] for i, (_, name, _) in enumerate(manifest.MANIFEST_FIELDS)}
        kinds = {"rows": valid, "null_age": valid & field["age"].isNull(), "null_fare": valid & field["fare"].isNull(),
                 "null_embarked": valid & field["embarked"].isNull(), "invalid": ~valid}
        counts = _parsed_data_lines(changes).groupBy(day.alias("day")).agg(
            *[F.sum(F.when(kind, F.col("change")).otherwise(0)).alias(name) for name, kind in kinds.items()])
        counts.write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}")
        new.unpersist()

    return _start(spark, source, write, checkpoint, available_now, max_files)


def read_quality(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-day counts: the sum of every batch's additions."""
    counts = ["rows", "null_age", "null_fare", "null_embarked", "invalid"]
    updates = (spark.read.schema(f"day date, {', '.join(f'{c} long' for c in counts)}")
               .parquet(f"{out_dir}/updates"))
    totals = updates.groupBy("day").agg(*[F.sum(c).cast("long").alias(c) for c in counts])
    return totals.where(F.col("rows") + F.col("invalid") > 0)  # days that all lines have left are gone


def stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed lines through ingestion to completion and return the typed rows."""
    root = fresh_path(spark, "manifest-stream")
    query = start_ingest(spark, f"{data_dir}/{TABLE}.parquet", f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return read_ingested(spark, f"{root}/out")


def stream_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed lines through the per-day quality counts and return the final counts."""
    root = fresh_path(spark, "manifest-quality")
    query = start_quality(spark, f"{data_dir}/{TABLE}.parquet", f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return read_quality(spark, f"{root}/out")


# Reference SQL (DuckDB, tables as views by name): once every line has landed, the streams
# equal these batch computations.
STREAM_INGEST_SQL = INGEST_MANIFESTS_SQL
STREAM_QUALITY_SQL = MANIFEST_DAILY_QUALITY_SQL
