"""Full-depth regression trees and forests of any size, many of them in one pass.

Models are trained side by side: each row names the models it takes part in, so folds, sizes and trees
are all keys of one Spark job.  Nodes with more rows than a task should hold are split over the cluster, level by
level; as soon as a node is small its rows go to one task, which finishes the subtree.  Both search every
place between two values for the smallest squared error, without bins, samples or a depth limit.
Splitting ends where all targets or all features of a node are equal.

No split parts rows with equal features, and for the squared error their number and mean target say all
about them.  So they are merged into one point first, for each tree by the rows that it draws.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.operators.sizing import broadcast_if_small
from tabprep.session import stored

# Most points of a node that one task finishes, and trees that share one copy of the points.
NODE_ROWS = 200_000
TREES_TOGETHER = 20
NODE = ["model", "tree", "path"]
# A draw below the first limit takes a row no time, below the second once, and so on: Poisson shares.
DRAWS = 1 << 30
DRAW_LIMITS = np.array([int(DRAWS * s) for s in np.cumsum([exp(-1) / factorial(k) for k in range(13)])])
SUBTREE = "model int, tree int, path string, feature array<int>, threshold array<double>, below array<int>, value array<double>"


# -- one node's rows in memory ---------------------------------------------------------------------
def _best_cuts(order, node, x, w, wy, starts, weight, total):
    """Per node the cut of one feature with the largest sum of squared sums over weights: score, threshold."""
    score, threshold = np.full(len(starts), -np.inf), np.zeros(len(starts))
    value, own = x[order], node[order]
    after = np.flatnonzero((own[1:] == own[:-1]) & (value[1:] > value[:-1]))
    if len(after):
        cum_w, cum_wy = (np.concatenate([[0.0], np.cumsum(a[order])]) for a in (w, wy))
        k = own[after]
        left_w, left = cum_w[after + 1] - cum_w[starts[k]], cum_wy[after + 1] - cum_wy[starts[k]]
        gain = left ** 2 / left_w + (total[k] - left) ** 2 / (weight[k] - left_w)
        first = np.flatnonzero(np.diff(k, prepend=-1))
        top = np.maximum.reduceat(gain, first)
        hits = np.flatnonzero(gain == np.repeat(top, np.diff([*first, len(k)])))
        chosen = after[hits[np.searchsorted(k[hits], k[first])]]
        middle = (value[chosen] + value[chosen + 1]) / 2
        score[k[first]] = top
        threshold[k[first]] = np.where(middle < value[chosen + 1], middle, value[chosen])
    return score, threshold


def grow_tree(x: np.ndarray, y: np.ndarray, w: np.ndarray, depth: float = np.inf) -> tuple:
    """feature, threshold, below and value per node of a tree, all nodes of a level at once.

    Rows with a feature value up to the threshold go to node ``below``, others to the next one; -1
    marks a leaf.  Each feature's row order is sorted once and then kept as nodes divide.
    """
    wy, levels, size = w * y, [], 0
    orders = [np.argsort(column, kind="stable") for column in x.T]
    node, m = np.zeros(len(y), np.int64), 1
    while m:
        rows = orders[0]
        starts = np.searchsorted(node[rows], np.arange(m))
        weight, total = np.add.reduceat(w[rows], starts), np.add.reduceat(wy[rows], starts)
        low, high = np.minimum.reduceat(y[rows], starts), np.maximum.reduceat(y[rows], starts)
        score, feature, threshold = np.full(m, -np.inf), np.full(m, -1), np.zeros(m)
        for f, order in enumerate(orders):
            own, cut = _best_cuts(order, node, x[:, f], w, wy, starts, weight, total)
            better = own > score
            score[better], feature[better], threshold[better] = own[better], f, cut[better]
        feature[(low == high) | (len(levels) >= depth)] = -1
        inner = feature >= 0
        size += m
        rank = np.cumsum(inner) - 1
        levels.append((feature, threshold, np.where(inner, size + 2 * rank, -1), np.where(low == high, low, total / weight)))
        m = 2 * int(inner.sum())
        rows = rows[inner[node[rows]]]
        own = node[rows]
        orders = [order[inner[node[order]]] for order in orders]
        node[rows] = 2 * rank[own] + (x[rows, feature[own]] > threshold[own])
        small = np.min_scalar_type(max(m, 1))  # short numbers sort faster
        orders = [order[np.argsort(node[order].astype(small), kind="stable")] for order in orders]
    return tuple(np.concatenate(part) for part in zip(*levels, strict=True))


def apply_tree(tree: tuple, x: np.ndarray) -> np.ndarray:
    """The tree's value for each row of ``x``."""
    feature, threshold, below, value = tree
    place, rows = np.zeros(len(x), np.int64), np.arange(len(x))
    while len(rows := rows[below[place[rows]] >= 0]):
        at = place[rows]
        place[rows] = below[at] + (x[rows, feature[at]] > threshold[at])
    return value[place]


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(rows, -1)


def _subtrees(key: tuple, grown: list[tuple]) -> pa.Table:
    model, tree, path = (k.as_py() for k in key)
    types = [pa.int32(), pa.int32(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.float64()), pa.list_(pa.int32()),
             pa.list_(pa.float64())]
    rows = [[model] * len(grown), [tree] * len(grown), [path] * len(grown), *([g[i].tolist() for g in grown] for i in range(4))]
    return pa.table([pa.array(c, t) for c, t in zip(rows, types, strict=True)], [c.split()[0] for c in SUBTREE.split(", ")])


def _finish(key: tuple, rows: pa.Table) -> pa.Table:
    """Subtrees of one node, one for each of the trees whose weights and mean targets the points carry."""
    x, means, weights = (_matrix(rows[c], len(rows)) for c in ("x", "means", "weights"))
    return _subtrees(key, [grow_tree(x[w > 0], y[w > 0], w[w > 0]) for y, w in zip(means.T, weights.T, strict=True) if w.any()])


def _score(key: tuple, points: pa.Table, subtrees: pa.Table) -> pa.Table:
    """Sum and number of the subtrees' values for each point of their node."""
    x = _matrix(points["x"], len(points)) if len(points) else np.empty((0, 1))
    total = np.zeros(len(x))
    for i in range(len(subtrees) if len(x) else 0):
        tree = tuple(subtrees[c][i].values.to_numpy() for c in ("feature", "threshold", "below", "value"))
        total += apply_tree(tree, x)
    return pa.table({"model": points["model"], "x": points["x"].cast(pa.list_(pa.float64())), "total": total,
                     "trees": np.full(len(x), len(subtrees), np.int64)})


# -- nodes too large for a task --------------------------------------------------------------------
def _cluster_splits(rows: DataFrame) -> DataFrame:
    """The best cut of every node of ``rows`` (model, tree, path, x, y, w), found over the cluster.

    Values are cut into ranges; a running total over the ranges and one inside each give the sums on both
    sides of every value.  Nodes that can't be split have no feature, only their mean.
    """
    sums = ["w", "wy", "n"]
    cells = (rows.select(*NODE, "y", "w", F.posexplode("x").alias("f", "v")).groupBy(*NODE, "f", "v")
             .agg(F.sum("w").alias("w"), F.sum(F.col("w") * F.col("y")).alias("wy"), F.count("*").alias("n"),
                  F.min("y").alias("low"), F.max("y").alias("high")))
    cells = stored(cells.repartitionByRange(*NODE, "f", "v").withColumn("part", F.spark_partition_id()))
    feature = Window.partitionBy(*NODE, "f")
    earlier = feature.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (cells.groupBy(*NODE, "f", "part").agg(*[F.sum(c).alias(c) for c in sums], F.min("v").alias("first"),
                                                   F.min("low").alias("low"), F.max("high").alias("high"))
             .select(*NODE, "f", "part", F.lead("first").over(feature.orderBy("part")).alias("next_first"),
                     *[F.sum(c).over(feature).alias(f"{c}_all") for c in sums],
                     *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in sums],
                     F.min("low").over(feature).alias("least"), F.max("high").over(feature).alias("most")))
    inside = Window.partitionBy(*NODE, "f", "part").orderBy("v")
    joined = cells.toDF(*cells.columns).join(parts, [*NODE, "f", "part"]).select(
        *NODE, "f", "v", "w_all", "wy_all", "n_all", "least", "most",
        F.coalesce(F.lead("v").over(inside), F.col("next_first")).alias("next"),
        *[(F.sum(c).over(inside) + F.col(f"{c}_before")).alias(f"{c}_left") for c in sums])
    gain = F.expr("wy_left * wy_left / w_left + (wy_all - wy_left) * (wy_all - wy_left) / (w_all - w_left)")
    middle = (F.col("v") + F.col("next")) / 2
    cut = F.when(F.col("next").isNotNull() & (F.col("least") < F.col("most")), F.struct(
        gain.alias("gain"), (-F.col("f")).alias("f"), (-F.col("v")).alias("v"),
        F.when(middle < F.col("next"), middle).otherwise(F.col("v")).alias("threshold"), F.col("n_left").alias("n")))
    return (joined.groupBy(*NODE).agg(F.max(cut).alias("cut"), F.first("n_all").alias("n"),
                                      F.first(F.col("wy_all") / F.col("w_all")).alias("mean"))
            .select(*NODE, (-F.col("cut.f")).alias("f"), "cut.threshold", F.col("cut.n").alias("n_left"),
                    (F.col("n") - F.col("cut.n")).alias("n_right"), "mean"))


def _moved(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """``rows`` with the path of the child they fall in; rows of nodes without a split stay."""
    cut = splits.where("f IS NOT NULL").select(*NODE, "f", "threshold", "n_left", "n_right")
    goes_left = F.col("x")[F.col("f")] <= F.col("threshold")
    step = F.when(F.col("f").isNull(), "").when(goes_left, "l").otherwise("r")
    return (rows.join(broadcast_if_small(cut), NODE, "left")
            .withColumn("size", F.when(goes_left, F.col("n_left")).otherwise(F.col("n_right")))
            .withColumn("path", F.concat("path", step)).drop("f", "threshold", "n_left", "n_right"))


# -- forests ---------------------------------------------------------------------------------------
def _numbers(models: Column | None) -> Column:
    return (F.array(F.lit(0)) if models is None else models).cast("array<int>")


def _model_rows(df: DataFrame, features: list[str], target: str, models: Column | None) -> DataFrame:
    """model, x and y of all complete rows; those with equal features lie together, so merging moves none."""
    rows = df.dropna(subset=[*features, target]).select(
        _numbers(models).alias("models"), F.array(*[F.col(c).cast("double") for c in features]).alias("x"),
        F.col(target).cast("double").alias("y"))
    return rows.repartition("x").select(F.explode("models").alias("model"), "x", "y")


def _times(draw: Column) -> Column:
    """How often a draw takes its row."""
    out = F.when(draw < int(DRAW_LIMITS[0]), 0.0)
    for k, limit in enumerate(DRAW_LIMITS[1:], 1):
        out = out.when(draw < int(limit), float(k))
    return out.otherwise(float(len(DRAW_LIMITS)))


@dataclass
class Forests:
    """Trained models: the splits of large nodes by level, and a table of the subtrees below them."""

    features: list[str]
    trees: int
    together: int
    subtrees: DataFrame
    splits: list[DataFrame] = field(default_factory=list)

    def keep(self) -> "Forests":
        """Train now and keep the subtrees in the shared folder, for repeated use."""
        self.subtrees = stored(self.subtrees)
        return self

    def predict(self, df: DataFrame, models: Column | None = None, name: str = "predicted") -> DataFrame:
        """``df`` once for each model number in the array ``models`` (default: 0), with ``model`` and its prediction.

        Rows with a missing feature get null.
        """
        x = F.array(*[F.col(c).cast("double") for c in self.features])
        rows = df.withColumn("model", F.explode(_numbers(models))).withColumn("_x", x)
        points = rows.dropna(subset=self.features).select("model", F.col("_x").alias("x")).distinct()
        points = points.select("*", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1), F.lit(self.together))).alias("tree"),
                               F.lit("").alias("path"))
        for level in self.splits:
            points = _moved(points, level).drop("size")
        scored = points.groupBy(*NODE).cogroup(self.subtrees.groupBy(*NODE)).applyInArrow(
            _score, "model int, x array<double>, total double, trees long")
        means = scored.groupBy("model", F.col("x").alias("_x")).agg((F.sum("total") / F.sum("trees")).alias(name))
        return rows.join(means, ["model", "_x"], "left").select("model", *df.columns, name)


def grow_forests(df: DataFrame, features: list[str], target: str, models: Column | None = None, trees: int = 1,
                 bootstrap: bool = False, seed: int = 42, node_rows: int = NODE_ROWS) -> Forests:
    """Full-depth trees on squared error for every model number in the array column ``models`` (default: 0).

    A row trains the models it names.  With ``bootstrap`` each tree draws rows with replacement by a
    seeded hash of their content, so reruns agree; equal rows are drawn together, and are best removed
    first.  Features and target are numeric; rows that lack one are left out.
    """
    rows = _model_rows(df, features, target, models)
    largest = rows.select("model", "x").distinct().groupBy("model").count().agg(F.max("count")).first()[0] or 0
    together = TREES_TOGETHER if largest <= node_rows else 1
    numbers = F.sequence(F.lit(0), F.lit(trees - 1), F.lit(together))
    rows = rows.select("*", F.explode(numbers).alias("tree"))
    block = range(min(together, trees))
    draws = {f"d{i}": F.pmod(F.xxhash64(F.lit(seed), "model", F.col("tree") + i, "x", "y"), F.lit(DRAWS)) for i in block}
    times = {i: F.when(F.col("tree") + i < trees, _times(F.col(f"d{i}")) if bootstrap else F.lit(1.0)).otherwise(0.0) for i in block}
    drawn = (rows.withColumns(draws) if bootstrap else rows).select("model", "tree", "x", "y", *[t.alias(f"w{i}") for i, t in times.items()])
    points = drawn.groupBy("model", "tree", "x").agg(*[F.sum(f"w{i}").alias(f"w{i}") for i in block],
                                                     *[F.sum(F.col(f"w{i}") * F.col("y")).alias(f"wy{i}") for i in block])
    points = points.select("model", "tree", F.lit("").alias("path"), "x", F.array(*[f"w{i}" for i in block]).alias("weights"),
                           F.array(*[F.coalesce(F.try_divide(f"wy{i}", f"w{i}"), F.lit(0.0)) for i in block]).alias("means"))
    if largest <= node_rows:
        return Forests(features, trees, together, points.groupBy(*NODE).applyInArrow(_finish, SUBTREE))
    small, leaves, splits = [], [], []
    large = points.select("*", F.col("means")[0].alias("y"), F.col("weights")[0].alias("w")).where("w > 0")
    while not (large := stored(large)).isEmpty():
        level = stored(_cluster_splits(large))
        splits.append(level)
        leaves.append(level.where("f IS NULL").select(
            *NODE, F.array(F.lit(-1)).alias("feature"), F.array(F.lit(0.0)).alias("threshold"),
            F.array(F.lit(-1)).alias("below"), F.array("mean").alias("value")))
        below = stored(_moved(large.drop("size"), level).where("size IS NOT NULL"))
        small.append(below.where(F.col("size") <= node_rows))
        large = below.where(F.col("size") > node_rows)
    subtrees = leaves[0]
    for part in leaves[1:]:
        subtrees = subtrees.unionByName(part)
    finished = small[0]
    for part in small[1:]:
        finished = finished.unionByName(part)
    grown = finished.select(*NODE, "x", "means", "weights").groupBy(*NODE).applyInArrow(_finish, SUBTREE)
    return Forests(features, trees, together, subtrees.unionByName(grown), splits)


def boost_trees(df: DataFrame, features: list[str], target: str, models: Column | None = None, rounds: int = 100,
                depth: int = 3, rate: float = 0.1) -> Forests:
    """Boosting on squared error from the mean target, for models whose points fit one task each.

    Every round fits a tree of ``depth`` to what is left and takes the share ``rate`` of it.  Models are
    numbered as in ``grow_forests``; one task trains each, so a model has at most NODE_ROWS distinct
    combinations of features.  With more rows than that, those with equal features are merged.
    """
    rows = df.dropna(subset=[*features, target]).select(
        F.explode(_numbers(models)).alias("model"), F.lit(0).alias("tree"), F.lit("").alias("path"),
        F.array(*[F.col(c).cast("double") for c in features]).alias("x"), F.col(target).cast("double").alias("y"), F.lit(1.0).alias("w"))
    if (rows.groupBy("model").count().agg(F.max("count")).first()[0] or 0) > NODE_ROWS:
        rows = (_model_rows(df, features, target, models).groupBy("model", "x")
                .agg(F.avg("y").alias("y"), F.count("*").cast("double").alias("w"))
                .select("model", F.lit(0).alias("tree"), F.lit("").alias("path"), "x", "y", "w"))

    def boost(key: tuple, rows: pa.Table) -> pa.Table:
        if len(rows) > NODE_ROWS:
            raise ValueError(f"{len(rows)} combinations of features are too many for one task")
        x, y, w, grown = _matrix(rows["x"], len(rows)), rows["y"].to_numpy(), rows["w"].to_numpy(), []
        start = (w * y).sum() / w.sum()
        left = y - start
        for _ in range(rounds):
            feature, threshold, below, value = grow_tree(x, left, w, depth)
            left = left - rate * apply_tree((feature, threshold, below, value), x)
            # Predictions are the mean over trees, so each tree carries the start and its share times their number.
            grown.append((feature, threshold, below, start + rounds * rate * value))
        return _subtrees(key, grown)

    return Forests(features, 1, 1, rows.groupBy(*NODE).applyInArrow(boost, SUBTREE))
