"""Spelling variants: words one edit apart, found with Bloom filters before anything is joined.

The vocabulary is a table of its own, however long it grows.  Each of its words sets a few bits in one
block of a filter for its length; the filters have a fixed size and go to every executor.  There all
edits of a word are probed by their hashes, which follow from the word's own without spelling them
out.  Only edits that a filter knows are written as words and joined with the vocabulary,
which removes the filter's errors.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.tables import byte_slices, table
from tabprep.session import fresh_path, stored

WORD = re.compile("[A-Za-zÀ-ÿ]{6,}")
SHORTEST = 6
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
MOST_BLOCKS = 1 << 22  # of 64 bits: 32 MB for all filters together
WORDS_PER_BLOCK = 4
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that powers have inverses
# Different words counted before they are passed on, and words whose edits one task probes.
WORDS_HELD = 300_000
WORDS_PER_TASK = 20_000


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _places(h: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and its bits (four of 64) of each hash."""
    h = _mixed(h)
    bits = np.zeros(len(h), np.uint64)
    for k in range(4):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * k)) & np.uint64(63))
    return ((h >> np.uint64(24)) % np.uint64(blocks)).astype(np.int64), bits


def _letters(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length).astype(np.uint64)


def _powers(length: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(length, BASE))


def _by_length(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, list[str]]]:
    for batch in batches:
        words = np.array(batch.column("word").to_pylist(), object)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            yield int(length), words[lengths == length].tolist()


def bloom_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """One filter per length of the distinct ``word`` values, in proportion to their number.

    Together the filters have at most MOST_BLOCKS blocks and one per length; with more words they only err more often.
    """
    sizes = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    share = min(1 / WORDS_PER_BLOCK, MOST_BLOCKS / max(1, sum(sizes.values())))
    blocks = {length: 1 + int(n * share) for length, n in sizes.items()}

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, own in _by_length(batches):
            block, bits = _places(_letters(own, length) @ _powers(length), blocks[length])
            yield pa.RecordBatch.from_pydict({"length": np.full(len(own), length, np.int32), "block": block,
                                              "bits": bits.view(np.int64)})

    filled = words.select("word").mapInArrow(fill, "length int, block long, bits long")
    out = {length: np.zeros(n, np.uint64) for length, n in blocks.items()}
    merged = filled.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    of, block, bits = (merged[c].to_numpy() for c in ("length", "block", "bits"))
    for length, own in out.items():
        own[block[of == length]] = bits[of == length].view(np.uint64)
    return out


def probed_edits(words: list[str], length: int, filters: dict[int, np.ndarray]) -> Iterator[tuple[str, str]]:
    """(word, edit) for every edit that a filter knows: one letter less, or a later letter in one place.

    Every pair one edit apart has one side from which it is reached so.
    """
    letters, powers = _letters(words, length), _powers(length)
    terms = letters * powers
    total = terms.sum(1)
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))

    def known(h: np.ndarray, size: int) -> np.ndarray:
        block, bits = _places(h, len(filters[size]))
        return np.flatnonzero(filters[size][block] & bits == bits)

    before = np.zeros(len(words), np.uint64)
    for i in range(length):
        if length - 1 in filters:
            for k in known(before + (total - before - terms[:, i]) * inverse, length - 1):
                if i == 0 or words[k][i] != words[k][i - 1]:  # of equal neighbours one is taken out
                    yield words[k], words[k][:i] + words[k][i + 1:]
        before = before + terms[:, i]
        for letter in LETTERS:
            later = np.flatnonzero(letters[:, i] < letter)
            for k in later[known(total[later] + (letter - letters[later, i]) * powers[i], length)]:
                yield words[k], words[k][:i] + chr(letter) + words[k][i + 1:]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n, near, near_n for every two words of ``vocabulary`` (word, n) one edit apart, in both directions.

    Words are distinct and consist of LETTERS.
    """
    spark = vocabulary.sparkSession
    filters = spark.sparkContext.broadcast(bloom_filters(vocabulary))

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, own in _by_length(batches):
            for at in range(0, len(own), WORDS_PER_TASK):
                pairs = list(probed_edits(own[at:at + WORDS_PER_TASK], length, filters.value))
                yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)], ["word", "near"])

    parts = max(spark.sparkContext.defaultParallelism, vocabulary.count() // WORDS_PER_TASK)
    spread = vocabulary.select("word").repartition(parts, "word")
    found = spread.mapInArrow(probe, "word string, near string")
    one_way = stored(found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
                     .join(vocabulary, "word").select("word", "n", "near", "near_n"))
    return one_way.unionByName(one_way.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                              F.col("word").alias("near"), F.col("n").alias("near_n")))


def spelling_groups(vocabulary: DataFrame, ratio: int = 5) -> DataFrame:
    """Per word of ``vocabulary`` (word, n) the form it is a variant of: word, form, root, n, n_near, form_n.

    The form is the most frequent near word (first in code-point order on ties) if it is at least ``ratio``
    times as frequent, else null.  ``root`` is where following forms ends; counts rise on the way, so
    it does.  A word without near words has n_near 0 and is its own root.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    words = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.n")).alias("form_n")))
    # Each step doubles how far the roots reach.
    steps = stored(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        steps = longer.drop("next")
        if longer.where("next IS NOT NULL").isEmpty():
            break
    return words.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_counts(docs: DataFrame, least: int = 5, typo_every: int = 199) -> DataFrame:
    """word and n of all words of six letters or more that the texts hold ``least`` times or more.

    Words are whole runs of Latin letters; only A to Z are lower-cased.  In one of ``typo_every`` pairs of
    document and word a letter is left out, chosen by a checksum, so that known misspellings exist.
    Null texts have no words; repeated rows count each; a null doc_id reads as ``null``.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pydict({"word": pa.array(list(held), pa.string()), "n": pa.array(list(held.values()), pa.int64())})
            held.clear()
            return out

        for part in byte_slices(batches, "text"):
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                start = zlib.crc32(f"{'null' if doc is None else doc}:".encode())
                for run, n in Counter(WORD.findall((text or "").encode().lower().decode())).items():
                    checksum = zlib.crc32(run.encode(), start)
                    if checksum % typo_every == 0:
                        at = checksum % len(run)
                        run = run[:at] + run[at + 1:]
                    if len(run) >= SHORTEST:
                        held[run] += n
            if len(held) > WORDS_HELD:
                yield rows()
        yield rows()

    counted = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among all words of the ``documents`` table."""
    path = fresh_path(spark, "vocabulary")
    word_counts(table(spark, folder, "documents")).write.parquet(path)
    return spelling_groups(spark.read.parquet(path))
