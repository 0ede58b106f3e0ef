"""Language identification by cross-parsing against labelled text.

Each language has a reference text and the suffix automaton of it.  A document is parsed from left
to right into the longest phrases that occur in the reference.  A language that needs few phrases
describes the document well; the count times log2 of the reference's length, per byte, estimates
the cross-entropy, and the lowest wins.

All documents of an Arrow batch are parsed side by side: their letters are laid out in rows of
``ROW_BYTES`` and the automaton steps through one column at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tabprep.llm.tables import byte_slices, table

# The bounded training sample: documents per language, and bytes of reference text drawn from them.
SAMPLE_DOCUMENTS = 100
REFERENCE_BYTES = 40_000
PASSAGE_CHARS = 200
ROW_BYTES = 256
UNDETERMINED = "und"


def letters(text: str):
    """Lower-case letters with one space between words."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}]+", " "))


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``data``."""
    edges: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in data:
        state, at = len(edges), last
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and c not in edges[at]:
            edges[at][c] = state
            at = link[at]
        if at >= 0:
            target = edges[at][c]
            if length[target] > length[at] + 1:
                copy = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and edges[at].get(c) == target:
                    edges[at][c] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    return edges


class CrossParser:
    """Counts phrases of many texts against the reference text of every language."""

    def __init__(self, references: dict[str, bytes]):
        self.languages = sorted(references)
        used = sorted(set(b"".join(references.values())))
        # Column 0 is for bytes that no reference has, the last one for padding.
        self.codes = np.zeros(256, np.int32)
        self.codes[used] = np.arange(1, len(used) + 1)
        self.padding = len(used) + 1
        self.tables = [self._table(references[x], self.padding + 1) for x in self.languages]
        self.weights = np.array([np.log2(len(references[x]) + 1) for x in self.languages])

    def _table(self, reference: bytes, width: int) -> np.ndarray:
        """For a state and a byte: twice the next state's offset, plus 1 where a phrase begins."""
        edges = suffix_automaton(reference)
        table = np.empty((len(edges), width), np.int32)
        begin = np.ones(width, np.int32)  # a byte that never occurs is a phrase of its own
        for c, state in edges[0].items():
            begin[self.codes[c]] = 2 * state * width + 1
        table[:] = begin
        for i, own in enumerate(edges[1:], 1):
            for c, state in own.items():
                table[i, self.codes[c]] = 2 * state * width
        table[:, self.padding] = 2 * width * np.arange(len(edges))
        return table.ravel()

    def costs(self, texts: list[bytes]) -> np.ndarray:
        """Bits per byte of every text (row) in every language (column).

        A phrase also ends where a row of ``ROW_BYTES`` does, alike for all languages.
        """
        sizes = np.array([len(t) for t in texts], np.int64)
        rows = np.maximum(1, -(-sizes // ROW_BYTES))
        first = np.concatenate([[0], np.cumsum(rows)[:-1]])
        grid = np.full(int(rows.sum()) * ROW_BYTES, self.padding, np.int32)
        data = self.codes[np.frombuffer(b"".join(texts), np.uint8)]
        starts = np.cumsum(sizes) - sizes
        grid[np.arange(len(data)) + np.repeat(first * ROW_BYTES - starts, sizes)] = data
        columns = np.ascontiguousarray(grid.reshape(-1, ROW_BYTES).T)
        out = np.empty((len(texts), len(self.tables)))
        for k, table in enumerate(self.tables):
            state = np.zeros(columns.shape[1], np.int32)
            phrases = np.zeros(columns.shape[1], np.int32)
            for column in columns:
                state >>= 1
                state += column
                state = table.take(state)
                phrases += state & 1
            out[:, k] = np.add.reduceat(phrases, first) * self.weights[k] / np.maximum(sizes, 1)
        return out


@lru_cache(maxsize=1)
def _parser(references: tuple[tuple[str, bytes], ...]) -> CrossParser:
    return CrossParser(dict(references))


def learn_references(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS,
                     size: int = REFERENCE_BYTES) -> dict[str, bytes]:
    """A reference text per value of ``lang``, from rows (doc_id, lang, text).

    It is fitted on a bounded sample: ``documents`` rows per language, those whose numbers hash
    lowest, each giving passages spread evenly over its text, ``size`` bytes in all.  Rows without
    a language, number or letter teach nothing.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= documents).select("doc_id").distinct().collect())
    own = (known.where(F.col("doc_id").isin([r.doc_id for r in chosen]))
           .select("lang", "doc_id", letters("text").alias("letters")).where("letters <> ''").distinct())
    room = F.floor(F.lit(size) / F.count("*").over(Window.partitionBy("lang")))
    rows = (own.withColumn("room", room)
            .select("lang", "doc_id", F.xxhash64("letters").alias("order"), _passages().alias("passages")).collect())
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.doc_id, r.order)):
        texts.setdefault(row.lang, []).append(row.passages)
    return {lang: " ".join(own).encode()[:size] for lang, own in texts.items()}


def _passages():
    """Passages spread evenly over the column letters, room characters together."""
    return F.expr(f"""
        CASE WHEN length(letters) <= room THEN letters
        ELSE array_join(transform(sequence(0, greatest(room div {PASSAGE_CHARS}, 1) - 1), i -> substring(
            letters, int(i * length(letters) div greatest(room div {PASSAGE_CHARS}, 1)) + 1,
            int(least(room, {PASSAGE_CHARS})))), ' ') END""")


def identify_languages(docs: DataFrame, references: dict[str, bytes],
                       keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with lang_pred and score of the whole text.

    ``lang_pred`` is the language that needs the fewest normalised phrases, of equals the first by
    name; texts that are null or have no letter are ``und`` with score 0, as is every text when
    there is no reference.  Repeated rows are read each, and an empty table gives an empty one.  The score is 1 less the ratio of the best cost to the second best.
    Columns named lang_pred or score are replaced.
    """
    kept = docs.select(*(c for c in keep or docs.columns if c not in ("lang_pred", "score")),
                       letters("text").alias("__letters"))
    model = tuple(sorted(references.items()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "__letters", 1 << 20):
            texts = [t.encode() for t in part.column("__letters").to_pylist()]
            languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if model:
                parser = _parser(model)
                costs = parser.costs(texts)
                best = costs.argmin(axis=1)
                ranked = np.sort(np.column_stack([costs, np.full(len(texts), np.inf)]), axis=1)
                languages = [parser.languages[k] if t else UNDETERMINED
                             for k, t in zip(best, texts, strict=True)]
                scores = np.where([bool(t) for t in texts],
                                  1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-12), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                [*part.schema.names[:-1], "lang_pred", "score"])

    schema = StructType([*kept.schema.fields[:-1], StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    return kept.mapInArrow(run, schema)


def held_out(folds: int, fold: int):
    """Whether a document is kept from training: by the checksum of its number."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those in which no language can be recognised, the others with their language.

    A null ``lang`` takes the recognised language; labels stay as they are.  Where no text is labelled
    to learn from, all that have a letter are kept unlabelled.
    """
    references = learn_references(docs.where(~held_out(3, 1)))
    if not references:
        return docs.where(letters("text") != "")
    found = identify_languages(docs, references)
    named = found.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return named.where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents")
    references = learn_references(docs.where(~held_out(3, 1)))
    found = identify_languages(docs, references, keep=["doc_id"])
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
