"""Mixing sources to target weights by pivotal rounding of copy numbers.

A source's target over its size says how many copies of each of its documents the mix should take,
say 1.3: one for certain and another with probability 0.3.  Pivotal rounding settles these
probabilities in pairs: words move at random from one document of a pair to the other until one
of them has probability 0 or 1.  The expected words of the pair never change, so the whole source
ends within one document of its target.  Documents are paired inside buckets of each source; the
one document that every bucket leaves open is settled with those of other buckets, up a tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabprep.llm.tables import table
from tabprep.session import stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Buckets of every source and how many meet in one at the next level: 4096, 256, 16, 1.
BUCKETS = 4096
FAN_IN = 16

ROW = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("source_key", pa.string()),
                 ("size", pa.int64()), ("source_size", pa.int64()), ("target", pa.float64()),
                 ("copies", pa.int64()), ("part", pa.float64()), ("bucket", pa.int64()),
                 ("draw", pa.float64())])


def word_count(text: str = "text"):
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """source_key, source_size and target of every source, from rows (source, source_key, size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share all words.  No
    target exceeds ``most`` times its source; what is over goes to the others by weight.  With
    sources ordered by the water level at which they are full, the level reached is the highest
    of "words left over weights left".  These windows see one row per source.
    """
    sources = sizes.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_full = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    after = by_full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
            .withColumn("most", most * F.col("source_size"))
            .withColumn("left", F.sum("source_size").over(everything)
                        - F.sum("most").over(by_full) + F.col("most"))
            .withColumn("level", F.col("left") / F.sum("weight").over(after))
            .withColumn("level", F.max("level").over(everything))
            .select("source_key", "source_size",
                    F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pivotal rounding within each (source_key, bucket) of rows sorted by these, largest first.

    ``part`` is the probability of one more copy.  It comes back null, and ``copies`` final, for
    all documents but at most one per bucket.
    """
    size, copies, part, draw = (ROW.get_field_index(x) for x in ("size", "copies", "part", "draw"))
    group = ROW.get_field_index("source_key"), ROW.get_field_index("bucket")
    waiting: list | None = None
    for batch in batches:
        out: list[list] = []
        for row in map(list, zip(*(column.to_pylist() for column in batch.columns), strict=True)):
            if not row[size]:  # no words to balance: settled by itself
                row[copies] += row[draw] < row[part]
                row[part] = None
            elif 0 < row[part] < 1:
                if waiting and any(waiting[k] != row[k] for k in group):
                    out.append(waiting)
                    waiting = None
                if waiting is None:
                    waiting = row
                    continue
                up = min(row[size] * (1 - row[part]), waiting[size] * waiting[part])
                down = min(row[size] * row[part], waiting[size] * (1 - waiting[part]))
                moved = up if row[draw] * (up + down) < down else -down
                for one, words in ((row, moved), (waiting, -moved)):
                    one[part] += words / one[size]
                    if min(one[part], 1 - one[part]) < 1e-12:
                        one[copies] += round(one[part])
                        one[part] = None
                both = row, waiting
                out += [x for x in both if x[part] is None]
                waiting = next((x for x in both if x[part] is not None), None)
                continue
            else:
                row[copies] += round(row[part])
                row[part] = None
            out.append(row)
        yield _batch(out)
    yield _batch([waiting] if waiting else [])


def _batch(rows: list[list]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in ROW]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(columns, ROW, strict=True)], schema=ROW)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
                seed: int = 17) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns a row per row of ``docs`` (doc_id, source, text): doc_id, size in words, source_size,
    target, copies, taken (words with repeats) and text_hash.  Null text has size 0; a null source
    is a source of its own.  Draws depend on numbers, texts and ``seed`` only, so reruns agree.
    An empty table gives no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source",
                              key.alias("source_key"), word_count().alias("size"))
                  .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(BUCKETS))))
    # Targets reach the documents by source and bucket, so no key holds a whole large source.
    targets = (rows.select("source_key", "bucket").distinct()
               .join(source_targets(rows, weights, most), "source_key"))
    wanted = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    opened = (rows.join(targets, ["source_key", "bucket"])
              .withColumn("copies", F.floor(wanted)).withColumn("part", wanted - F.floor(wanted))
              .withColumn("draw", F.lit(0.0)))
    settled = None
    level, buckets = 0, BUCKETS
    while True:
        draw = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed + level)), F.lit(1 << 52)) / (1 << 52)
        done = stored(opened.withColumn("draw", draw).select(*ROW.names)
                      .repartition("source_key", "bucket")
                      .sortWithinPartitions("source_key", "bucket", F.desc("size"), "doc_id", "text_hash")
                      .mapInArrow(settle, from_arrow_schema(ROW)))
        final = done.where("part is null")
        settled = final if settled is None else settled.unionByName(final)
        opened = done.where("part is not null")
        if buckets == 1:
            break
        level, buckets = level + 1, buckets // FAN_IN
        opened = opened.withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
    # One document of each source is still open; it goes where the source ends nearer its target.
    last = opened.withColumn("copies", F.col("copies") + F.round("part").cast("long"))
    return settled.unionByName(last).select(
        "doc_id", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"), "text_hash")


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with each document as often as the mix takes it."""
    taken = (mix_sources(docs).where("copies > 0")
             .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), "copies"))
    taken = taken.groupBy("__id", "__hash").agg(F.sum("copies").alias("__copies"))
    marked = docs.withColumn("__text_hash", F.xxhash64("text"))
    once = marked.dropDuplicates(["doc_id", "__text_hash"])
    same = once["doc_id"].eqNullSafe(taken["__id"]) & (once["__text_hash"] == taken["__hash"])
    return (once.join(taken, same)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all ``documents`` takes of each, with the sources' sizes and targets."""
    return mix_sources(table(spark, folder, "documents")).drop("text_hash", "copies")
