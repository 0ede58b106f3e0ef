"""Small helpers shared by the corpus operators: table paths, row selection, batches by size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.session import fresh_path

# Text handed to one call of a Python-side encoder or parser, so memory follows bytes, not rows.
SLICE_BYTES = 4 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` keeps, each document once.

    ``decisions`` has doc_id, text_hash (``xxhash64(text)``) and kept for every row.  Of a document
    listed several times with the same number and text one row comes back.  Null numbers match null
    numbers.  Only documents to drop or listed again are written down and looked up, so the texts
    of the others stay where they are unless those lists are large.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "decisions")
    (decisions.groupBy("doc_id", "text_hash").agg(F.count("*").alias("rows"), F.bool_or("kept").alias("kept"))
     .where("NOT kept OR rows > 1").drop("rows").write.parquet(path))
    special = spark.read.parquet(path).withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash"})

    def same(listed: DataFrame):
        return docs["doc_id"].eqNullSafe(listed["__id"]) & (F.xxhash64(docs["text"]) == listed["__hash"])

    out = docs.join(special, same(special), "left_anti")
    again = special.where("kept")
    if not again.isEmpty():
        repeated = docs.join(again, same(again), "left_semi").withColumn("__hash", F.xxhash64("text"))
        out = out.unionByName(repeated.dropDuplicates(["doc_id", "__hash"]).drop("__hash"))
    return out


def byte_slices(batches: Iterable[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``limit`` bytes of ``column``.

    For a column of arrays, ``limit`` is the number of their elements.
    A single longer value makes a piece of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(measure(values), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(int(start), int(end - start))
