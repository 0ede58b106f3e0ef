"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up a weight per term and misses what only a combination of terms says.  The
machine also gives each term a short vector; the product of two vectors weighs the pair.  All
pairs of a text cost one pass over its terms, since their sum is half of the squared sum of the
vectors less the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabprep.llm.language_id import held_out
from tabprep.llm.tables import byte_slices, table

BUCKETS = 1 << 18
FACTORS = 6
THRESHOLD = 0.3
# The bounded training sample, and in how many of its documents a term must stand to count.
SAMPLE_DOCUMENTS = 15_000
LEAST_DOCUMENTS = 8
CLEAR = 8.0
EPOCHS = 12
BATCH = 256


def hashed_terms(text: str = "text"):
    """The distinct lower-case words of a text as buckets, and one bucket for their number."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}]+"), lambda w: w != "")
    buckets = F.array_distinct(F.transform(words, lambda w: F.pmod(F.hash(w), F.lit(BUCKETS))))
    size = F.floor(F.log2(F.size(buckets) + F.lit(1))).cast("string")
    return F.concat(buckets, F.array(F.pmod(F.hash(F.concat(F.lit("\nsize "), size)), F.lit(BUCKETS))))


class Machine(NamedTuple):
    """A factorization machine for texts given as flat terms and the first position of each."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def sums(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.vectors[terms], starts, axis=0)

    def score(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of toxicity per text; every text has at least one term."""
        squares = np.add.reduceat((self.vectors[terms] ** 2).sum(axis=1), starts)
        pairs = ((self.sums(terms, starts) ** 2).sum(axis=1) - squares) / 2
        raw = self.bias + np.add.reduceat(self.weights[terms], starts) + pairs
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit_machine(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = EPOCHS, rate: float = 0.2,
                decay: float = 1e-4, least: int = LEAST_DOCUMENTS, seed: int = 11) -> Machine:
    """Logistic loss, gradient steps scaled per weight, over small batches of texts."""
    rng = np.random.default_rng(seed)
    prior = (toxic.sum() + 1) / (len(toxic) + 20)
    machine = [np.log(prior / (1 - prior)), np.zeros(BUCKETS, np.float32),
               np.zeros((BUCKETS, FACTORS), np.float32)]
    if not len(texts):
        return Machine(*machine)
    sizes = np.array([len(t) for t in texts])
    seen = np.bincount(np.concatenate(texts), minlength=BUCKETS)
    common = np.flatnonzero(seen >= least)
    # How far a term's share of toxic texts is from the average, in standard deviations: terms
    # that stand out count in full, those within chance hardly.
    share = toxic.mean()
    bad = np.bincount(np.concatenate(texts), np.repeat(toxic, sizes), minlength=BUCKETS)[common]
    spread = np.sqrt(seen[common] * max(share * (1 - share), 1e-9))
    value = np.minimum(1, (np.abs(bad - share * seen[common]) / spread / CLEAR) ** 2)
    place = np.full(BUCKETS, -1)
    place[common] = np.arange(len(common))
    rows = [own[own >= 0] for own in (place[t] for t in texts)]
    bias, weights = machine[0], np.zeros(len(common))
    vectors = rng.normal(0, 0.02, (len(common), FACTORS))
    weight_squares, vector_squares = np.full(len(common), 1e-3), np.full(vectors.shape, 1e-3)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), BATCH):
            chosen = order[start:start + BATCH]
            chosen = chosen[[len(rows[k]) > 0 for k in chosen]]
            if not len(chosen):
                continue
            sizes = np.array([len(rows[k]) for k in chosen])
            terms = np.concatenate([rows[k] for k in chosen])
            starts = np.cumsum(sizes) - sizes
            now = Machine(bias, weights * value, vectors * value[:, None])
            slope = toxic[chosen] - now.score(terms, starts)
            bias += rate * slope.mean()
            each = np.repeat(slope, sizes)
            used, at = np.unique(terms, return_inverse=True)
            step = np.bincount(at, each) * value[used] - decay * BATCH * weights[used]
            weight_squares[used] += step ** 2
            weights[used] += rate * step / np.sqrt(weight_squares[used])
            rest = np.repeat(now.sums(terms, starts), sizes, axis=0) - now.vectors[terms]
            pull = np.stack([np.bincount(at, each * rest[:, f]) for f in range(FACTORS)], axis=1)
            pull *= value[used, None]
            pull -= decay * BATCH * vectors[used]
            vector_squares[used] += pull ** 2
            vectors[used] += 0.2 * rate * pull / np.sqrt(vector_squares[used])
    machine[0] = bias
    machine[1][common] = weights * value
    machine[2][common] = vectors * value[:, None]
    return Machine(*machine)


def learn_toxicity(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> Machine:
    """Fits the machine on a bounded sample: the ``documents`` labels whose numbers hash lowest.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either teach nothing.
    """
    sample = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
              .select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(documents))
    # At most ``documents`` rows of two numbers are broadcast.
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "toxic", hashed_terms().alias("terms")).toArrow().sort_by("doc_id"))
    terms = rows["terms"].combine_chunks() if rows.num_rows else []
    return fit_machine([np.asarray(t.values) for t in terms], rows["toxic"].to_numpy().astype(float))


def score_toxicity(docs: DataFrame, machine: Machine, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with the probability of toxicity as score.

    Whole texts are scored.  Null counts as empty; an empty text gets the score of a text without known terms.  A column
    named score is replaced, others stay.
    """
    kept = docs.select(*(c for c in keep or docs.columns if c != "score"), hashed_terms().alias("__terms"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "__terms", 1 << 20):
            terms = part.column("__terms")
            starts = terms.offsets.to_numpy()[:-1] - terms.offsets[0].as_py()
            scores = machine.score(terms.flatten().to_numpy(), starts)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(scores, pa.float64())],
                                             [*part.schema.names[:-1], "score"])

    schema = StructType([*kept.schema.fields[:-1], StructField("score", DoubleType())])
    return kept.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from three quarters of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    machine = learn_toxicity(docs, labels.where(~held_out(4, 2)))
    scored = score_toxicity(docs, machine, keep=["doc_id"])
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
