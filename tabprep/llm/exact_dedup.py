"""Exact duplicates: digest runs merged up a tree, then the winners handed back down.

Every input partition sorts the digests of its own texts into a run.  In each round
``fan_in`` neighbouring runs meet and are merged into one longer run that keeps, per digest, the
smallest document and the number of copies.  Runs are also spread by digest, so every round works
on all machines and a text copied a billion times is one row per run from the first merge on.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.tables import keep_documents, table
from tabprep.session import stored

FAN_IN = 16
# A digest and an independent second hash with the length: texts count as equal only if all agree.
IDENTITY = ["digest", "second_hash", "length"]


def normalised(text: str = "text"):
    """Each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def equal_groups(rows: DataFrame, identity: list[str], fan_in: int = FAN_IN) -> DataFrame:
    """``rows`` with first_id, first_row and copies: the smallest row that equals each, and how many.

    ``rows`` is stored and has doc_id, row (a unique number), run (its partition) and the columns
    ``identity``, which are equal for equal texts.  Null doc_ids come last.
    """
    def merged(runs: DataFrame) -> DataFrame:
        return (runs.groupBy("run", *identity)
                .agg(F.min("first").alias("first"), F.sum("copies").alias("copies")))

    number = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "row")
    leaves = merged(rows.withColumn("first", number).withColumn("copies", F.lit(1).cast("long")))
    top = leaves
    for _ in range(max(1, math.ceil(math.log(max(rows.rdd.getNumPartitions(), 2), fan_in)))):
        top = merged(top.withColumn("run", F.floor(F.col("run") / fan_in)))
    repeated = top.where("copies > 1").drop("run")
    # Down again by way of the leaves: no key of this second join exceeds one input partition.
    by_run = leaves.select("run", *identity).join(repeated, identity)
    alone = F.col("copies").isNull()
    return (rows.join(by_run, ["run", *identity], "left")
            .withColumn("first_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")))
            .withColumn("first_row", F.when(alone, F.col("row")).otherwise(F.col("first.row")))
            .withColumn("copies", F.coalesce("copies", F.lit(1)).cast("long")).drop("first"))


def exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """One row per document: which document of its equal texts stays.

    Texts are equal when identical after each run of white space becomes one space; null counts
    as empty.  The smallest ``doc_id`` stays (null numbers last); of rows that repeat a number and
    text one stays.  Columns: doc_id, keep_id, group_size, kept, text_sha256, text_hash (of the
    raw text).  Other columns of ``docs`` are not read; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normalised().alias("norm"))
    rows = stored(texts.select(
        "doc_id", "text_hash", F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2("norm", 256)).alias("digest"),
        F.xxhash64("norm").alias("second_hash"), F.length("norm").alias("length")))
    return equal_groups(rows, IDENTITY, fan_in).select(
        "doc_id", F.col("first_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("first_row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "text_hash")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each set of equal texts."""
    return keep_documents(docs, exact_duplicates(docs))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat an earlier text, over the whole ``documents`` table."""
    return exact_duplicates(table(spark, folder, "documents")).drop("text_hash")
