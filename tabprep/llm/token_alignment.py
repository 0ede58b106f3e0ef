"""Which tokens of two tokenizers stand for the same text, and how often over the whole corpus.

Both tokenizers cut the same bytes.  All their tokens are sorted by start; where a start reaches the
running maximum of the ends before it, a group ends.  Inside a group the tokens overlap, and each
token of one side is linked with each of the other.  How many documents hold a linked pair of ids tells
which token of the second vocabulary best stands for one of the first.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.bpe import VOCABULARY, codec, encode_plain
from tabprep.llm.tables import byte_slices, table
from tabprep.llm.token_counts import MODEL, _processor, split_text
from tabprep.session import fresh_path

# Text aligned at a time, and pairs of ids (held by at least two documents) that are sent to every executor.
ALIGNED_CHARS = 500_000
BROADCAST_PAIRS = 4_000_000
ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "a array<int>, b array<int>, times array<long>")


class Aligner:
    """Groups and links of texts under a byte-level vocabulary (A) and a sentencepiece model (B)."""

    def __init__(self, vocabulary: str, model: str):
        self.engine, self.b = codec(vocabulary).engine, _processor(model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_sizes = np.array(codec(vocabulary).sizes)
        self.b_sizes = np.array([len(b) for b in self.b_bytes])
        # Each id as text with what follows it: another of its side, the other side, the next group.
        most = max(len(self.a_sizes), len(self.b_sizes))
        self.names = np.array([[f"{i}{mark}" for i in range(most)] for mark in ",|;"], object)

    def encode(self, pieces: list[str]) -> tuple[list, list] | None:
        """Ids of both sides for the pieces of a text, each after a space; None if B doesn't keep the bytes."""
        b = self.b.encode(pieces, num_threads=1)
        if any(b"".join([self.b_bytes[i] for i in ids]) != b" " + p.encode() for p, ids in zip(pieces, b, strict=True)):
            return None
        return [encode_plain(self.engine, " " + p) for p in pieces], b

    def align(self, a: list[list[int]], b: list[list[int]]) -> Iterator[tuple]:
        """Per piece: tokens of A and B, groups, links, the groups as text, and linked ids with their times."""
        counts = np.array([[len(x) for x in side] for side in (a, b)])
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        ends = np.concatenate([np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])])
        starts = ends - np.concatenate([self.a_sizes[a], self.b_sizes[b]])
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, starts))
        reached = np.maximum.accumulate(ends[order])
        group = np.empty(len(order), np.int64)
        group[order] = np.concatenate([[0], np.cumsum(starts[order][1:] >= reached[:-1])])
        of_a, of_b = group[:len(a)], group[len(a):]
        size = np.array([np.bincount(of_a), np.bincount(of_b)])
        # Where tokens stand in the written groups: behind those of earlier groups, A before B.
        before = np.concatenate([[[0], [0]], np.cumsum(size, 1)], 1)
        names = np.empty(len(order), object)
        last_a = np.append(of_a[1:] != of_a[:-1], True).astype(int)
        last_b = np.append(of_b[1:] != of_b[:-1], True).astype(int)
        names[np.arange(len(a)) + before[1][of_a]] = self.names[last_a, a]
        names[np.arange(len(b)) + before[0][of_b + 1]] = self.names[2 * last_b, b]
        # Equal ids of a group count together before its two sides are crossed.
        (ga, ia, ta), (gb, ib, tb) = (self._distinct(g, i) for g, i in ((of_a, a), (of_b, b)))
        first_b, own_b = np.searchsorted(gb, ga), np.bincount(gb)[ga]
        at_a = np.repeat(np.arange(len(ga)), own_b)
        at_b = np.arange(len(at_a)) + np.repeat(first_b - np.cumsum(own_b) + own_b, own_b)
        links = np.concatenate([[0], np.cumsum(size[0] * size[1])])
        edges = np.concatenate([[0], np.cumsum(counts[0])])  # pieces in tokens of A
        firsts = np.append(of_a, len(size[0]))[edges]
        tokens = before.sum(0)
        cut = np.searchsorted(ga[at_a], firsts)
        for k, (start, end) in enumerate(zip(firsts[:-1], firsts[1:], strict=True)):
            pairs = slice(cut[k], cut[k + 1])
            yield (*counts[:, k], end - start, links[end] - links[start], "".join(names[tokens[start]:tokens[end]].tolist()),
                   ia[at_a[pairs]], ib[at_b[pairs]], ta[at_a[pairs]] * tb[at_b[pairs]])

    @staticmethod
    def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple:
        key, times = np.unique(group << 32 | ids, return_counts=True)
        return key >> 32, key & 0xFFFFFFFF, times


class _Text:
    """What the pieces of one text add up to."""

    def __init__(self):
        self.sums, self.digest, self.pairs, self.kept, self.held = np.zeros(4, np.int64), hashlib.sha256(), [], True, 0
        self.tail = ""

    def add(self, n_a, n_b, groups, links, names, a, b, times) -> None:
        self.sums += (n_a, n_b, groups, links)
        self.digest.update((self.tail + names[:-1]).encode())
        self.tail = names[-1]
        self.pairs.append((a << 32 | b, times))
        self.held += len(a)
        if self.held > 4 * ALIGNED_CHARS:
            self.merge()

    def merge(self) -> None:
        ids, times = (np.concatenate(x) for x in zip(*self.pairs, strict=True))
        order = np.argsort(ids, kind="stable")
        first = np.flatnonzero(np.diff(ids[order], prepend=-1))
        self.pairs, self.held = [(ids[order][first], np.add.reduceat(times[order], first))], 0

    def row(self) -> tuple:
        if not self.kept or not self.pairs:
            return 0, 0, 0, 0, "", [], [], []
        self.merge()
        ids, times = self.pairs[0]
        return (*self.sums.tolist(), self.digest.hexdigest(), ids >> 32, ids & 0xFFFFFFFF, times)


@lru_cache(maxsize=2)
def aligner(vocabulary: str, model: str) -> Aligner:
    return Aligner(vocabulary, model)


def align_batch(texts: list[str | None], own: Aligner) -> list[tuple]:
    """One row (columns of ALIGNED) per text; long texts are aligned piece by piece."""
    out, waiting, chars = [_Text() for _ in texts], [], 0

    def flush() -> None:
        if waiting:
            owners, a, b = zip(*waiting, strict=True)
            for i, found in zip(owners, own.align(a, b), strict=True):
                out[i].add(*found)
            waiting.clear()

    for i, text in enumerate(texts):
        pieces = split_text(text) if text else []
        for at in range(0, len(pieces), 16):
            part = pieces[at:at + 16]
            ids = own.encode(part)
            if ids is None:
                out[i].kept = False
                break
            waiting += [(i, *x) for x in zip(*ids, strict=True)]
            chars += sum(map(len, part))
            if chars > ALIGNED_CHARS:
                flush()
                chars = 0
    flush()
    return [t.row() for t in out]


def token_alignments(docs: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """Per document how its tokens in two vocabularies line up, and how usual their links are.

    ``vocabulary`` is a byte-level tokenizers JSON file (A), ``model`` a sentencepiece file (B); every
    executor has both.  Tokens are those of the text after one space, special strings being plain text.
    Columns: doc_id; n_a, n_b (tokens); n_groups; n_links (pairs of an A and a B token in one group);
    n_best (links whose pair of ids is in more documents than any other pair with that A id, ties
    included); count_sum (documents that hold the pair, summed over links); groups_sha256 of
    ``a1,a2|b1;a3|b2,b3``.  A text that is null, empty or changed by B has no tokens: zeros and no digest.
    Repeated rows count each; other columns are not read; an empty table gives no rows.
    """
    spark = docs.sparkSession

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(vocabulary, model)
        types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64())]
        for part in byte_slices(batches, "text"):
            columns = zip(*align_batch(part.column("text").to_pylist(), own), strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(list(c), t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", *(c.split()[0] for c in ALIGNED.split(", "))])

    path = fresh_path(spark, "alignments")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {ALIGNED}")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path)
    pairs = rows.select("row", F.inline(F.arrays_zip("a", "b", "times")))
    pair_path = fresh_path(spark, "pairs")
    pairs.groupBy("a", "b").agg(F.count("*").alias("documents")).write.parquet(pair_path)
    counts = spark.read.parquet(pair_path)
    # One row per id of A.  A pair without a row in ``shared`` is in one document.
    best = F.broadcast(counts.groupBy("a").agg(F.max("documents").alias("most")))
    shared = counts.where("documents > 1")
    if shared.count() <= BROADCAST_PAIRS:
        shared = F.broadcast(shared)
    usual = (pairs.join(shared, ["a", "b"], "left").join(best, "a")
             .withColumn("documents", F.coalesce("documents", F.lit(1)))
             .groupBy("row").agg(F.sum(F.when(F.col("documents") == F.col("most"), F.col("times")).otherwise(0)).alias("n_best"),
                                 F.sum(F.col("documents") * F.col("times")).alias("count_sum")))
    return rows.drop("a", "b", "times").join(usual, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token alignments of the whole ``documents`` table; the folder defaults to TOKENIZER_DIR."""
    root = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignments(table(spark, folder, "documents"), os.path.join(root, VOCABULARY), os.path.join(root, MODEL))
