"""Learning curve: training and validation R2 of a forest as its training set grows.

Rows are cut into contiguous folds by table position.  For each validation fold, the training rows are
the other folds in position order, and each size takes the first rows of that order.  Because folds are
contiguous, "the first m training rows" is a single position range, found with the distributed rank
search.  The forests of all folds and sizes are trained and scored in one pass.
"""

from __future__ import annotations

from fractions import Fraction
import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.operators.evaluate import r2_by
from tabprep.operators.forests import grow_forests
from tabprep.operators.order_stats import group_extents, locate_ranks
from tabprep.operators.split import fold_sizes

SIZES = (0.1, 0.325, 0.55, 0.775, 1.0)


def _first_table_rows(df: DataFrame, position: str, features: list[str], target: str) -> DataFrame:
    """Complete rows, exact repeats removed keeping the first position of each."""
    content = features + [target]
    return (df.select(position, *content).dropna(subset=content)
            .groupBy(*content).agg(F.min(position).alias(position)))


def learning_curve(df: DataFrame, position: str, features: list[str], target: str, folds: int = 5,
                   sizes=SIZES, trees: int = 100, seed: int = 42) -> DataFrame:
    """One row per training size: train_size (of the first fold), mean train R2 and mean validation R2."""
    rows = _first_table_rows(df, position, features, target).persist(StorageLevel.MEMORY_AND_DISK)
    extents = group_extents(rows, position)
    n = extents.get(0, (0,))[0]
    held = fold_sizes(n, folds)
    starts = [sum(held[:i]) for i in range(folds)]
    counts = [[math.floor(Fraction(str(f)) * (n - held[v])) for f in sizes] for v in range(folds)]
    # The table row before which each training set ends: its own fold is skipped.
    ends = [[m if m <= starts[v] else m + held[v] for m in counts[v]] for v in range(folds)]
    inner = sorted(r for r in {*starts, *(e for fold in ends for e in fold)} if 0 < r < n)
    hits = locate_ranks(rows, position, {0: inner}, None, extents)

    def below(rank: int):
        """Rows whose place in the table is below ``rank``."""
        return F.lit(rank > 0) if rank <= 0 or rank >= n else F.col(position) < F.lit(hits[(0, rank)].value)

    fold = sum(((~below(s)).cast("int") for s in starts[1:]), F.lit(0))
    rows = rows.withColumn("_fold", fold)
    trained = F.array_compact(F.array(*[
        F.when((F.col("_fold") != v) & below(end), v * len(sizes) + i)
        for v in range(folds) for i, end in enumerate(ends[v])]))
    judged = F.sequence(F.col("_fold") * len(sizes), F.col("_fold") * len(sizes) + len(sizes) - 1)
    forests = grow_forests(rows, features, target, trained, trees, True, seed)
    own = F.floor(F.col("model") / len(sizes)) == F.col("_fold")
    scored = forests.predict(rows, F.concat(trained, judged)).withColumn("set", F.when(own, "valid").otherwise("train"))
    r2 = r2_by(scored, target, "predicted", ["model", "set"]).collect()
    rows.unpersist()
    named = [(counts[0][r["model"] % len(sizes)], r["set"], r["r2"]) for r in r2]
    scores = df.sparkSession.createDataFrame(named, "train_size bigint, set string, r2 double")
    return (scores.groupBy("train_size")
            .agg(F.avg(F.when(F.col("set") == "train", F.col("r2"))).alias("train_r2"),
                 F.avg(F.when(F.col("set") == "valid", F.col("r2"))).alias("valid_r2"))
            .orderBy("train_size"))
