"""Documents whose sets of five-word shingles are similar: a chosen-path join.

In each run a set follows a path: at every step the shingles have a random order, the same for all
sets, and each set moves on with its first.  Two sets of similarity s take the same step with
probability s, while sets that merely share a passage soon part.  A bucket is split by the next
step only while it is large; small ones are compared by brute force.  Runs are repeated until
enough similar pairs have met.  Texts whose buckets were split beyond two steps, where similar pairs
part more often, go on for more runs.

A pair that meets in several runs is compared and counted in the first.  Documents with equal sets
are one node, however many they are.  Comparing returns numbers of links and one edge per document,
so a group of similar documents never becomes a list of all its pairs.  Large buckets are compared
slice by slice, and each comparison works through a few rows and shingles at a time, so its memory
depends neither on the size of a group nor on the length of its texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.components import connected_components
from tabprep.llm.exact_dedup import equal_groups
from tabprep.llm.tables import byte_slices, keep_documents, table
from tabprep.operators.sizing import broadcast_if_small
from tabprep.session import stored

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
# Steps of a path, the size from which a bucket is split, and texts and shingles compared in one piece.
STEPS = 4
BUCKET = 4000
PIECE = 1000
PIECE_SHINGLES = 1 << 22
# What a comparison lays out at once: rows of a matrix, its columns, and shingles to be sorted.
ROWS = 256
COLUMNS = 1024
SORTED = 1 << 19
MIX = np.random.default_rng(41).integers(1, 2**63, 1024 * STEPS + WORDS + 2, np.uint64) | np.uint64(1)


def runs_needed(similarity: float, recall: float, steps: int = 2) -> int:
    """Runs after which pairs at the threshold have met with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** steps))


def planned_runs(similarity: float, recall: float) -> tuple[int, int]:
    """Runs for all texts, and for those whose buckets were split beyond two steps.

    Pairs that never take the same two steps may not meet at all; of the others, which may have parted
    later, so many meet in the further runs that both losses together stay within 1 - ``recall``.
    """
    runs = runs_needed(similarity, 1 - 0.99 * (1 - recall))  # something is left for the others
    parted = (1 - similarity ** 2) ** runs
    longest = 1 - similarity ** STEPS
    more = math.log((1 - recall - parted) / (longest ** runs - parted)) / math.log(longest)
    return runs, runs + max(0, math.ceil(more))


def word_hashes(text: str = "text"):
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingle_sets(words: pa.ListArray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  A text of one to four words has one."""
    sizes = np.diff(words.offsets.to_numpy())
    flat = words.flatten().to_numpy().view(np.uint64)
    ends = np.cumsum(sizes)
    end = np.repeat(ends, sizes)
    at = np.arange(len(flat))
    hashes = np.zeros(len(flat), np.uint64)
    for j in range(min(WORDS, len(flat))):
        inside = at[:len(flat) - j] + j < end[:len(flat) - j]
        hashes[:len(flat) - j] += np.where(inside, flat[j:] * MIX[j], np.uint64(0))
    hashes ^= hashes >> np.uint64(31)
    hashes *= MIX[WORDS]
    hashes ^= hashes >> np.uint64(29)
    return [np.unique(hashes[e - n:max(e - WORDS + 1, e - n + 1)] if n else hashes[:0])
            for n, e in zip(sizes, ends, strict=True)]


def _signatures(batches: Iterable[pa.RecordBatch], runs: int) -> Iterator[pa.RecordBatch]:
    """Size, digest and paths of each text's set."""
    for part in byte_slices(batches, "words", 1 << 19):
        sets = shingle_sets(part.column("words"))
        full = [s for s in sets if len(s)]
        sizes = np.array([len(s) for s in sets])
        digests = np.zeros((2, len(sets)), np.uint64)
        paths = np.zeros((len(full), runs * STEPS), np.uint64)
        if full:
            flat = np.concatenate(full)
            starts = np.cumsum([0, *map(len, full[:-1])])
            digests[0, sizes > 0] = np.add.reduceat(flat, starts)
            digests[1, sizes > 0] = np.add.reduceat((flat ^ (flat >> np.uint64(32))) * MIX[WORDS + 1], starts)
            for k in range(runs * STEPS):
                first = np.minimum.reduceat(flat * MIX[WORDS + 2 + k], starts)
                before = paths[:, k - 1] if k % STEPS else np.uint64(k + 1)
                paths[:, k] = (before ^ first) * MIX[WORDS] + first
        ends = np.cumsum(np.where(sizes > 0, runs * STEPS, 0))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("text_hash"), pa.array(sizes, pa.int64()),
             *(pa.array(d.view(np.int64)) for d in digests),
             pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                      paths.view(np.int64).ravel(), mask=pa.array(sizes == 0))],
            ["doc_id", "text_hash", "size", "digest", "second_digest", "paths"])


def _stripes(n: int) -> Iterator[slice]:
    return (slice(start, start + ROWS) for start in range(0, n, ROWS))


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share.  Hashes are taken range by range."""
    parts = -(-sum(map(len, sets)) // SORTED)
    edges = np.array([2**64 // parts * k for k in range(1, parts)], np.uint64)
    cuts = np.array([[0, *np.searchsorted(s, edges), len(s)] for s in sets])
    common = np.zeros((len(sets), len(sets)), np.float32)
    block = np.zeros((len(sets), COLUMNS), np.float32)
    for part in range(parts):
        low, high = cuts[:, part], cuts[:, part + 1]
        flat = np.concatenate([s[i:j] for s, i, j in zip(sets, low, high, strict=True)])
        owner = np.repeat(np.arange(len(sets), dtype=np.int32), high - low)
        order = np.argsort(flat, kind="stable")
        flat, owner = flat[order], owner[order]
        equal = flat[1:] == flat[:-1]
        shared = np.append(equal, False) | np.insert(equal, 0, False)[:len(flat)]
        new = ~np.insert(equal, 0, False)[:len(flat)]
        column, owner = np.cumsum(new[shared]) - 1, owner[shared]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            first, last = np.searchsorted(column, [start, start + COLUMNS])
            block[:] = 0
            block[owner[first:last], column[first:last] - start] = 1
            for rows in _stripes(len(sets)):
                common[rows] += block[rows] @ block.T
    return common


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """A matrix that says which of the sets have at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    common = _common(sets)
    out = np.empty(common.shape, bool)
    for rows in _stripes(len(sets)):
        union = sizes[rows, None] + sizes[None, :] - common[rows]
        out[rows] = common[rows] >= similarity * union - 1e-4
    np.fill_diagonal(out, False)
    return out


def _roots(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The smallest node that each one is connected with."""
    roots = nodes.copy()
    while True:
        best = np.concatenate([np.where(linked[rows], roots[None, :], np.iinfo(np.int64).max).min(axis=1)
                               for rows in _stripes(len(nodes))])
        best = np.minimum(roots, best)
        if np.array_equal(best, roots):
            return roots
        roots = best


def compare_bucket(rows: pa.Table, similarity: float) -> pa.Table:
    """Links within a bucket, or between two of its slices, of pairs that did not meet before."""
    nodes, first = np.unique(rows["node"].to_numpy(), return_index=True)  # repeated rows count once
    rows = rows.take(first)
    run = rows["run"][0].as_py()
    sets = [s.values.to_numpy().view(np.uint64) for s in rows["shingles"]]
    linked = similar_pairs(sets, similarity)
    buckets = np.array([b[:run] for b in rows["buckets"].to_pylist()], np.int64)  # some had more runs
    for earlier in range(run):
        linked &= buckets[:, earlier, None] != buckets[None, :, earlier]
    side = rows["slice"].to_numpy()
    if rows["one"][0].as_py() != rows["other"][0].as_py():
        linked &= side[:, None] != side[None, :]
    found = linked.any(axis=1)
    copies = rows["copies"].to_numpy()
    links = np.concatenate([linked[part] @ copies for part in _stripes(len(nodes))])
    return pa.table({"node": nodes[found], "links": links[found],
                     "root": _roots(linked, nodes)[found]})


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in byte_slices(batches, "words", 1 << 19):
        sets = pa.array([s.view(np.int64) for s in shingle_sets(part.column("words"))], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*part.columns[1:], sets], [*part.schema.names[1:], "shingles"])


def _split(nodes: DataFrame, runs: range, bucket: int) -> DataFrame:
    """A row per node and run: the path as far as it had to be split, and whether beyond two steps."""
    each = F.transform(F.sequence(F.lit(runs[0]), F.lit(runs[-1])),
                       lambda r: F.struct(r.alias("run"), F.slice("paths", r * STEPS + 1, STEPS).alias("path")))
    rows = nodes.select("node", F.explode(each).alias("x")).select("node", "x.*")
    rows = rows.withColumn("bucket", F.col("path")[0]).withColumn("far", F.lit(False))
    for step in range(1, STEPS):
        large = broadcast_if_small(rows.groupBy("bucket").count().where(F.col("count") > bucket)
                                   .select("bucket", F.lit(True).alias("large")))
        rows = (rows.join(large, "bucket", "left")
                .withColumn("bucket", F.when(F.col("large"), F.col("path")[step]).otherwise(F.col("bucket")))
                .withColumn("far", F.col("far") | (F.col("large").isNotNull() & F.lit(step > 1)))
                .drop("large"))
    return rows.drop("path")


def _buckets(nodes: DataFrame, runs: int, most: int, bucket: int) -> DataFrame:
    """``nodes`` with buckets, one for each run: ``most`` where they were split far, else ``runs``."""
    rows = _split(nodes, range(runs), bucket)
    if most > runs:
        far = stored(rows.where("far").select("node").distinct())
        if not far.isEmpty():
            rows = rows.unionByName(_split(stored(nodes.join(far, "node", "left_semi")), range(runs, most), bucket))
    ways = rows.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("run", "bucket"))).alias("buckets"))
    return nodes.drop("paths").join(ways.withColumn("buckets", F.col("buckets.bucket")), "node")


def _meetings(nodes: DataFrame, runs: int, piece: int) -> DataFrame:
    """``nodes`` with meetings: their buckets that hold a pair for the first time, and slices of these.

    A bucket whose members all were together in one earlier bucket has nothing new.  One with more
    than ``piece`` texts or ``PIECE_SHINGLES`` shingles is compared slice by slice.
    """
    slices = F.ceil(F.greatest(F.col("members") / piece, F.least("members", F.col("total") / PIECE_SHINGLES)))
    rows = nodes.select("node", "size", "buckets", F.posexplode("buckets").alias("run", "bucket"))
    together = [F.min(F.get("buckets", F.lit(k))) == F.max(F.get("buckets", F.lit(k))) for k in range(runs)]
    sizes = (rows.groupBy("bucket", "run")
             .agg(F.count("*").alias("members"), F.sum("size").alias("total"), F.array(*together).alias("together"))
             .where("members > 1 AND NOT exists(slice(together, 1, run), x -> x)")
             .select("bucket", "run", slices.cast("int").alias("slices")))
    found = (rows.select("node", "bucket", "run").join(sizes, ["bucket", "run"]).groupBy("node")
             .agg(F.collect_list(F.struct("bucket", "run", "slices")).alias("meetings")))
    return nodes.drop("size").join(found, "node")


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                      bucket: int = BUCKET, piece: int = PIECE) -> DataFrame:
    """One row per document with its group of similar documents.

    Words are lower case, between white space; a text of fewer than five words is one shingle, and
    texts without words are similar to none.  n_links is the number of documents with a Jaccard
    similarity of at least ``similarity``, equal ones included.  Linked documents form a group;
    class_id is its smallest doc_id (null numbers last), whose row is kept.  Rows that repeat a
    number and text are documents of their own, of which one is kept.  Every pair that is reported
    is compared exactly.  A pair at the threshold is found with probability ``recall`` or more.
    Columns: doc_id, class_id, n_links, kept, text_hash.
    """
    runs, most = planned_runs(similarity, recall)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_hashes().alias("words"))
    rows = stored(texts.mapInArrow(
        lambda batches: _signatures(batches, most),
        "doc_id long, text_hash long, size long, digest long, second_digest long, paths array<long>")
        .withColumn("run", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    classes = stored(equal_groups(rows, ["size", "digest", "second_digest"]))
    nodes = (classes.where("size > 0 AND row = first_row")
             .select(F.col("row").alias("node"), "doc_id", "text_hash", "size", "copies", "paths"))
    meeting = _meetings(stored(_buckets(nodes, runs, most, bucket)), most, piece)

    right = meeting.withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash"})
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    same = words["doc_id"].eqNullSafe(right["__id"]) & (words["text_hash"] == right["__hash"])
    columns = "node long, copies long, buckets array<long>, " \
              "meetings array<struct<bucket: long, run: int, slices: int>>, shingles array<long>"
    sets = (words.join(right, same).select(word_hashes().alias("words"), "node", "copies", "buckets", "meetings")
            .mapInArrow(_sets, columns))
    pieces = (sets.select("node", "copies", "buckets", "shingles", F.inline("meetings"))
              .withColumn("slice", F.pmod(F.xxhash64("node"), "slices").cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
              .withColumn("one", F.least("slice", "with")).withColumn("other", F.greatest("slice", "with")))
    found = stored(pieces.drop("with", "slices").groupBy("bucket", "one", "other")
                   .applyInArrow(lambda t: compare_bucket(t, similarity), "node long, links long, root long"))

    groups = connected_components(found.where("node <> root").select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    number = F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", F.col("node").alias("row"))
    member = nodes.select("node", number.alias("number")).join(groups, "node")
    smallest = member.groupBy("component").agg(F.min("number").alias("smallest"))
    grouped = (member.join(smallest, "component").join(links, "node", "left")
               .select(F.col("node").alias("first_row"), "smallest", "links"))
    empty = F.col("size") == 0
    return classes.join(grouped, "first_row", "left").select(
        "doc_id",
        F.when(empty, F.col("doc_id")).when(F.col("smallest").isNotNull(), F.col("smallest.doc_id"))
        .otherwise(F.col("first_id")).alias("class_id"),
        F.when(empty, F.lit(0)).otherwise(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("long")
        .alias("n_links"),
        (empty | (F.coalesce("smallest.row", "first_row") == F.col("row"))).alias("kept"), "text_hash")


def drop_similar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each group of similar ones."""
    return keep_documents(docs, similar_documents(docs))


def document_similarities(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and numbers of similar documents over the whole ``documents`` table."""
    return similar_documents(table(spark, folder, "documents")).drop("text_hash")
