"""Exact nearest vectors by inner product: columnar branch and bound.

Queries and candidates meet block by block.  Within a pair of blocks the candidates lie dimension
by dimension.  Scores grow a few dimensions at a time; what the remaining dimensions can still add
is at most the product of the remaining lengths (Cauchy-Schwarz), so candidates that can't reach
the best scores any more are dropped and the rest is compacted before the next dimensions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.tables import table
from tabprep.session import stored

NEAREST = 5
EVERY = 50
SCALE = 256
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
# Dimensions added per step.
STEP = 8


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and vector (array of long): floor(scale * x) of every component.

    Vectors that are null or hold a null or non-finite component take no part, nor do those
    without a number.  A number listed more than once counts once, with its smallest vector.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return (embeddings.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & ~odd)
            .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per dimension; short vectors count as if filled up with zeros."""
    own = vectors.combine_chunks()
    sizes = np.diff(own.offsets.to_numpy())
    at = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((width, len(sizes)))
    out[np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes), at] = own.flatten().to_numpy()
    return out


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray,
                  candidate_ids: np.ndarray, nearest: int, step: int = STEP):
    """Exact (query, candidate, score) of the ``nearest`` candidates of each query in one block.

    Both matrices have a row per dimension.  Of equal scores the smaller candidate number wins.
    """
    order = np.argsort(-(candidates ** 2).sum(axis=1), kind="stable")
    queries, candidates = queries[order], candidates[order]
    cuts = range(0, len(order), step)
    rest = lambda m: np.sqrt(np.cumsum((m ** 2)[::-1], axis=0)[::-1])
    query_rest, candidate_rest = rest(queries), rest(candidates)
    found = []
    for k, query in enumerate(queries.T):
        alive = np.flatnonzero(candidate_ids != query_ids[k])
        score = np.zeros(len(alive))
        for start in cuts:
            part = slice(start, start + step)
            score += query[part] @ candidates[part][:, alive]
            if len(alive) > nearest and start + step < len(order):
                # The best so far, scored in full, say what a candidate must still be able to reach.
                lead = alive[np.argpartition(-score, nearest - 1)[:nearest]]
                least = (query @ candidates[:, lead]).min()
                reach = query_rest[start + step, k] * candidate_rest[start + step, alive]
                keep = score + reach * (1 + 1e-9) >= least
                alive, score = alive[keep], score[keep]
        top = np.lexsort((candidate_ids[alive], -score))[:nearest]
        found.append((np.full(len(top), query_ids[k]), candidate_ids[alive[top]], score[top]))
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def nearest_vectors(embeddings: DataFrame, every: int = EVERY, nearest: int = NEAREST) -> DataFrame:
    """query_id, rank, vec_id and score of the highest inner products.

    Queries are the vectors whose number ``every`` divides, candidates all others.  Scores are
    exact while they stay below 2**53.  Queries with fewer candidates get fewer rows, an empty
    table none; other columns are not read.
    """
    vectors = stored(integer_vectors(embeddings))
    sizes = vectors.agg(F.count("*").alias("rows"),
                        F.count_if(F.col("vec_id") % every == 0).alias("queries")).first()
    query_blocks = max(1, -(-sizes.queries // QUERY_BLOCK))
    candidate_blocks = max(1, -(-sizes.rows // CANDIDATE_BLOCK))
    numbered = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = (vectors.where(F.col("vec_id") % every == 0)
               .withColumn("query_block", numbered(query_blocks, 1))
               .withColumn("candidate_block", each(candidate_blocks)))
    candidates = (vectors.withColumn("candidate_block", numbered(candidate_blocks, 2))
                  .withColumn("query_block", each(query_blocks)))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        width = max(max(map(len, t["vector"].to_pylist())) for t in (left, right)) or 1
        found = best_in_block(_matrix(left["vector"], width), left["vec_id"].to_numpy(),
                              _matrix(right["vector"], width), right["vec_id"].to_numpy(), nearest)
        return pa.table([pa.array(x.astype(np.int64)) for x in found], names)

    blocks = ["query_block", "candidate_block"]
    found = (queries.groupBy(blocks).cogroup(candidates.groupBy(blocks))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all ``embeddings``."""
    return nearest_vectors(table(spark, folder, "embeddings"))
