"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for the rest.

Tokens are tagged as the begin of a secret (B), inside one (I) or outside (O).  The field scores a
tag by the token's shape, the words beside it and features of the whole file, and a sequence by
its transitions; Viterbi decoding finds the best one.  Only tokens of six or more characters with a
digit may be tagged B or I.  All others are O for certain, so a text falls into short chains of
such tokens that are decoded independently, with the same result as decoding the whole.

The field is trained on what the fixed patterns match: it learns the look and the surroundings of
those secrets and finds others that no pattern covers.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tabprep.llm.tables import byte_slices, table

# kind: pattern, group that must be long enough, its least length.  Letters of the first in any case.
PATTERNS = {
    "assign": (re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
                          r"""["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
TAGGED = "tagged"
ORDER = {kind: i for i, kind in enumerate([*PATTERNS, TAGGED])}
# A token that may be secret, from its first character on.
POSSIBLE = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z+/_.-]*+[0-9][A-Za-z0-9+/_.-]*+=*")
LEAST_LENGTH = 6
NEAR = 40
WORD = re.compile(r"[^\W\d_]+")
B, I, O = range(3)
FORBIDDEN = -1e9
# The bounded training sample: documents read, and chains taken from them.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_CHAINS = 6_000
EPOCHS = 8


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns, leftmost without overlap per kind."""
    return [(m.start(), m.end(), kind) for kind, (pattern, group, least) in PATTERNS.items()
            for m in pattern.finditer(text) if len(m[group]) >= least]


def _shape(token: str) -> list[str]:
    body = token.rstrip("=.-")
    kinds = "".join(name for name, test in (("9", r"[0-9]"), ("f", r"[a-f]"), ("z", r"[g-z]"),
                                            ("F", r"[A-F]"), ("Z", r"[G-Z]"), (".", r"[+/_.-]"))
                    if re.search(test, body))
    length = f"length {min(int(math.log2(len(token)) * 2), 13)}"
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(body, body[1:], strict=False))
    return [f"kinds {kinds}", length, f"kinds {kinds} {length}", f"changes {min(changes, 6)}",
            f"start {WORD.match(token)[0][:4] if WORD.match(token) else ''}"]


def chains(text: str) -> Iterator[tuple[list[tuple[int, int]], list[list[str]]]]:
    """Runs of neighbouring tokens that may be secret: their spans and features."""
    tokens = [m.span() for m in POSSIBLE.finditer(text) if m.end() - m.start() >= LEAST_LENGTH]
    many = f"file {min(int(math.log2(len(tokens) + 1)), 6)}"
    spans: list[tuple[int, int]] = []
    features: list[list[str]] = []
    for start, end in tokens:
        if spans and re.search(r"\w", text[spans[-1][1]:start]):
            yield spans, features
            spans, features = [], []
        before, after = text[max(0, start - NEAR):start], text[end:end + NEAR]
        words = WORD.findall(before)[-2:]
        gap = re.search(r"[\W_]*$", before)[0].strip()[-2:]
        following = WORD.search(after)
        spans.append((start, end))
        features.append(["bias", many, *_shape(text[start:end]), f"gap {gap}",
                         *(f"before {w.lower()}" for w in words),
                         f"after {following[0].lower() if following else ''}"])
    if spans:
        yield spans, features


class Covers:
    """Finds what spans of fixed patterns touch a place.  Those of one kind are in order and don't overlap."""

    def __init__(self, found: list[tuple[int, int, str]]):
        own = [[s for s in found if s[2] == kind] for kind in PATTERNS]
        self.kinds = [([end for _, end, _ in spans], spans) for spans in own if spans]

    def first(self, start: int, end: int) -> tuple[int, int, str] | None:
        """The first span of the first kind that shares characters with the place."""
        for ends, spans in self.kinds:
            k = bisect_right(ends, start)
            if k < len(spans) and spans[k][0] < end:
                return spans[k]
        return None


def labels(spans: list[tuple[int, int]], covers: Covers) -> list[int]:
    """Tags of a chain's tokens by the secrets that cover them."""
    tags, previous = [], None
    for start, end in spans:
        cover = covers.first(start, end)
        tags.append(O if cover is None else I if cover == previous else B)
        previous = cover
    return tags


class Field:
    """Weights of a linear-chain conditional random field over the tags B, I and O."""

    def __init__(self):
        self.weights: dict[str, np.ndarray] = {}
        self.moves = np.zeros((3, 3))
        self.moves[O, I] = FORBIDDEN

    def _scores(self, features: list[list[str]]) -> np.ndarray:
        none = np.zeros(3)
        return np.array([sum((self.weights.get(f, none) for f in own), none) for own in features])

    def fit(self, examples: list[tuple[list[list[str]], list[int]]], epochs: int = EPOCHS,
            rate: float = 0.3, decay: float = 1e-4) -> Field:
        """Gradient ascent on the log-likelihood with a step size per weight."""
        squares: dict[str, np.ndarray] = {}
        move_squares = np.full((3, 3), 1e-6)
        order = np.random.default_rng(3)
        for _ in range(epochs):
            for k in order.permutation(len(examples)):
                features, tags = examples[k]
                tag, pair = self._expected(self._scores(features))
                for own, expected, real in zip(features, tag, tags, strict=True):
                    slope = -expected
                    slope[real] += 1
                    for f in own:
                        weight = self.weights.setdefault(f, np.zeros(3))
                        step = slope - decay * weight
                        square = squares.setdefault(f, np.full(3, 1e-6))
                        square += step * step
                        weight += rate * step / np.sqrt(square)
                slope = -pair
                for a, b in zip([O, *tags], [*tags, O], strict=True):
                    slope[a, b] += 1
                slope[O, I] = 0
                move_squares += slope * slope
                self.moves += rate * slope / np.sqrt(move_squares)
        return self

    def _expected(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of tags and sums of those of transitions, by the forward-backward method."""
        n = len(scores)
        forward, backward = np.zeros((n, 3)), np.zeros((n, 3))
        forward[0] = self.moves[O] + scores[0]
        for t in range(1, n):
            forward[t] = scores[t] + np.logaddexp.reduce(forward[t - 1][:, None] + self.moves, axis=0)
        backward[-1] = self.moves[:, O]
        for t in range(n - 2, -1, -1):
            backward[t] = np.logaddexp.reduce(self.moves + scores[t + 1] + backward[t + 1], axis=1)
        total = np.logaddexp.reduce(forward[-1] + backward[-1])
        tag = np.exp(forward + backward - total)
        pair = np.zeros((3, 3))
        pair[O] += tag[0]
        pair[:, O] += tag[-1]
        for t in range(1, n):
            pair += np.exp(forward[t - 1][:, None] + self.moves + scores[t] + backward[t] - total)
        return tag, pair

    def decode(self, features: list[list[str]]) -> list[int]:
        """The best tags of a chain between two certain O, by the Viterbi method."""
        scores = self._scores(features)
        best, back = self.moves[O] + scores[0], []
        for own in scores[1:]:
            paths = best[:, None] + self.moves
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + own
        tags = [int((best + self.moves[:, O]).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


def find_spans(text: str, field: Field) -> list[tuple[int, int, str]]:
    """All secrets of a text: the patterns' spans and tagged ones that none of them covers."""
    found = base_spans(text)
    covers = Covers(found)
    extra: list[list[int]] = []
    for spans, features in chains(text):
        if all(covers.first(*span) for span in spans):
            continue
        for (start, end), tag in zip(spans, field.decode(features), strict=True):
            if tag == B:
                extra.append([start, end])
            elif tag == I:
                extra[-1][1] = end
    new = [(a, b, TAGGED) for a, b in extra if not covers.first(a, b)]
    return sorted([*found, *new], key=lambda s: (s[0], ORDER[s[2]]))


def learn_field(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, most: int = SAMPLE_CHAINS) -> Field:
    """Fits the field on a bounded sample: ``most`` chains from about ``documents`` documents.

    Documents are drawn by the hash of their number; equal chains count once.  Without any chain, nothing is tagged.
    """
    share = min(1.0, documents / max(docs.count(), 1))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text"):
            rows = [("\x1f".join("\x1e".join(f) for f in features), labels(spans, covers))
                    for text in part.column("text").to_pylist() if text
                    for covers in [Covers(base_spans(text))] for spans, features in chains(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()),
                 pa.array([r[1] for r in rows], pa.list_(pa.int32()))], ["features", "tags"])

    rows = (drawn.select("text").mapInArrow(extract, "features string, tags array<int>")
            .dropDuplicates(["features", "tags"]).orderBy(F.xxhash64("features", "tags"), "features").limit(most).collect())
    field = Field()
    field.weights["bias"] = np.array([0.0, 0.0, 1.0])
    return field.fit([([f.split("\x1e") for f in r.features.split("\x1f")], r.tags) for r in rows])


def find_secrets(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with secrets: an array of (kind, start, end) over every whole text.

    Positions are code points, the end exclusive; spans are ordered by start, then kind.  Null and
    empty texts have none, repeated rows are searched each, and an empty table gives an empty one.
    A column named secrets is replaced, others stay.
    """
    kept = docs.drop("secrets")
    span = StructType([StructField("kind", StringType()), StructField("start", LongType()),
                       StructField("end", LongType())])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text"):
            spans = [[{"kind": k, "start": a, "end": b} for a, b, k in find_spans(t or "", field)]
                     for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(spans, arrow)],
                                             [*part.schema.names, "secrets"])

    return kept.mapInArrow(scan, StructType([*kept.schema.fields, StructField("secrets", ArrayType(span))]))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the whole ``documents`` table: counts per pattern and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, learn_field(docs))

    def count(kind: str):
        own = F.filter("secrets", lambda s: s["kind"] == kind)
        return F.size(own).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != TAGGED)
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
