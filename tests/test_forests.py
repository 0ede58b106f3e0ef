import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.operators import forests
from tabprep.operators.forests import apply_tree, boost_trees, grow_forests, grow_tree
from tabprep.operators.trees import assemble, bins_needed, gradient_boosting


def plain_tree(x, y, at):
    """The prediction at one point by splitting row by row, trying every cut."""
    if y.min() == y.max() or (x == x[0]).all():
        return y.mean()
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for low, high in zip(values[:-1], values[1:]):
            left = x[:, f] <= low
            gain = y[left].sum() ** 2 / left.sum() + y[~left].sum() ** 2 / (~left).sum()
            if best is None or gain > best[0] + 1e-9:
                best = (gain, f, (low + high) / 2)
    _, f, cut = best
    side = (x[:, f] > cut) == (at[f] > cut)
    return plain_tree(x[side], y[side], at)


def test_tree_equals_row_by_row_splitting():
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 12, (150, 3)).astype(float), rng.integers(0, 99, 150).astype(float)
    points = rng.uniform(-1, 13, (60, 3))
    got = apply_tree(grow_tree(x, y, np.ones(150)), points)
    assert got == pytest.approx([plain_tree(x, y, p) for p in points])


def test_weights_count_as_repeated_rows():
    rng = np.random.default_rng(2)
    x, y, w = rng.integers(0, 5, (80, 2)).astype(float), rng.integers(0, 9, 80).astype(float), rng.integers(1, 4, 80)
    points = rng.uniform(0, 5, (50, 2))
    repeated = grow_tree(np.repeat(x, w, 0), np.repeat(y, w), np.ones(w.sum()))
    assert apply_tree(grow_tree(x, y, w.astype(float)), points) == pytest.approx(apply_tree(repeated, points))


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    data = [(float(a), int(b), float(rng.integers(0, 50)), int(i % 3)) for i, (a, b) in
            enumerate({(round(a, 2), b) for a, b in zip(rng.normal(size=400), rng.integers(0, 30, 400))})]
    return spark.createDataFrame(data, "a double, b int, y double, fold int")


def predictions(forests, rows, models=None):
    return {(r["model"], r["a"], r["b"]): r["predicted"] for r in forests.predict(rows, models).collect()}


@pytest.mark.parametrize("bootstrap", [False, True])
def test_nodes_split_over_the_cluster_give_the_same_trees(spark, rows, bootstrap):
    models = F.array_except(F.sequence(F.lit(0), F.lit(2)), F.array("fold"))
    grown = [grow_forests(rows, ["a", "b"], "y", models, 3, bootstrap, node_rows=n) for n in (1_000, 40)]
    assert not grown[0].splits and len(grown[1].splits) >= 3
    one, other = (predictions(g, rows, F.array("fold")) for g in grown)
    assert len(one) == rows.count() and one == pytest.approx(other)


def test_full_trees_reproduce_distinct_rows_and_rare_values(spark, rows):
    for node_rows in (50, 200_000):
        fitted = grow_forests(rows, ["a", "b"], "y", node_rows=node_rows).predict(rows)
        assert fitted.where("abs(predicted - y) > 1e-9 OR predicted IS NULL").isEmpty()
    usual = spark.range(40_000).select((F.col("id") % 100).cast("double").alias("a"), F.lit(50.0).alias("y"))
    rare = usual.union(spark.createDataFrame([(100.0, 1000.0)], usual.schema))
    for node_rows in (10_000, 200_000):
        point = grow_forests(rare, ["a"], "y", node_rows=node_rows).predict(rare.where("a = 100"))
        assert point.first()["predicted"] == 1000


def test_boosting_counts_combinations_of_features_not_rows(spark, monkeypatch):
    monkeypatch.setattr(forests, "NODE_ROWS", 50)
    many = spark.range(900).select((F.col("id") % 30).cast("double").alias("a"), F.col("id").cast("double").alias("y"))
    fitted = boost_trees(many, ["a"], "y", rounds=300).predict(many.select("a").distinct()).collect()
    assert {r["a"]: r["predicted"] for r in fitted} == pytest.approx({float(a): a + 435.0 for a in range(30)}, abs=0.5)


def test_deeper_than_thirty_levels(spark):
    rows = spark.range(60).select(F.pow(F.lit(3.0), "id").alias("a"), F.pow(F.lit(9.0), "id").alias("y"))
    fitted = grow_forests(rows, ["a"], "y")
    assert fitted.predict(rows).where("predicted <> y").isEmpty()


def test_gaps_and_many_equal_rows(spark):
    rows = spark.createDataFrame([(1.0, 4.0)] * 300 + [(1.0, 8.0)] * 100 + [(2.0, 7.0), (None, 3.0), (2.0, None)], "a double, y double")
    for node_rows in (20, 200_000):
        fitted = grow_forests(rows, ["a"], "y", node_rows=node_rows).predict(rows.select("a").distinct())
        assert {r["a"]: r["predicted"] for r in fitted.collect()} == {1.0: 5.0, 2.0: 7.0, None: None}


def test_boosting_in_one_task_and_over_the_cluster_agree(spark, rows):
    local = boost_trees(rows, ["a", "b"], "y", rounds=20).predict(rows)
    spread = gradient_boosting(assemble(rows, ["a", "b"]), "y", bins_needed(rows, ["a", "b"]), rounds=20)
    other = {(r["a"], r["b"]): r["predicted"] for r in spread.transform(assemble(rows, ["a", "b"])).collect()}
    got = {(r["a"], r["b"]): r["predicted"] for r in local.collect()}
    assert got == pytest.approx(other, rel=1e-6)
