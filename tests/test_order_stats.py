import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.operators import order_stats
from tabprep.operators.order_stats import exact_quantiles, locate_ranks, segment_rows


@pytest.fixture()
def tiny_fetch(monkeypatch):
    """Force the bucket refinement path on small inputs."""
    monkeypatch.setattr(order_stats, "FETCH_LIMIT", 7)


def _values(spark):
    rng = np.random.default_rng(7)
    vals = [float(v) for v in rng.normal(size=500)] + [3.0] * 200 + [None] * 5 + [float("nan")] * 3
    df = spark.createDataFrame([(v, i % 4) for i, v in enumerate(vals)], "x double, k long")
    clean = np.array([v for v in vals if v is not None and not np.isnan(v)])
    return df, clean


@pytest.mark.parametrize("refine", [False, True])
def test_quantiles_match_numpy_linear_interpolation(spark, request, refine):
    if refine:
        request.getfixturevalue("tiny_fetch")
    df, clean = _values(spark)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, ["x"], probs)["x"]
    assert got == pytest.approx(list(np.percentile(clean, [p * 100 for p in probs])), rel=1e-12)


def test_even_count_integer_median_is_fractional(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "v long")
    assert exact_quantiles(df, ["v"], [0.5])["v"] == [2.5]


def test_all_null_column_gives_none(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    assert exact_quantiles(df, ["v"], [0.25, 0.5]) == {"v": [None, None]}


def test_locate_ranks_by_group_with_hot_value(spark, tiny_fetch):
    rows = [(g, v) for g in range(3) for v in list(range(50)) + [7] * 100]
    df = spark.createDataFrame(rows, "g long, v long")
    hits = locate_ranks(df, "v", {g: [0, 8, 60, 149] for g in range(3)}, "g")
    ordered = sorted(list(range(50)) + [7] * 100)
    for g in range(3):
        for k in (0, 8, 60, 149):
            assert hits[(g, k)].value == ordered[k]
            assert hits[(g, k)].below == sum(1 for x in ordered if x < ordered[k])


@pytest.mark.parametrize("refine", [False, True])
def test_segments_exact_with_hot_group_of_copies(spark, request, refine):
    if refine:
        request.getfixturevalue("tiny_fetch")
    # A third of all rows are identical copies; cuts fall inside the copies.
    rows = [(i, "a") for i in range(400)] + [(-1, "hot")] * 200
    df = spark.createDataFrame(rows, "id long, s string").withColumn("h", F.xxhash64(F.lit(1), "id", "s"))
    out = segment_rows(df, "h", {0: [100, 300, 450]}, ["id", "s"])
    sizes = dict((r["_segment"], r["count"]) for r in out.groupBy("_segment").count().collect())
    assert sizes == {0: 100, 1: 200, 2: 150, 3: 150}
    assert out.count() == 600
    assert out.where("s = 'hot'").count() == 200
    assert out.select("id", "s").distinct().count() == 401


@pytest.mark.parametrize("wide", [[], [float("inf")], [float("-inf"), float("inf"), 5e-324, -1.7e308, 1.7e308, 0.0]])
def test_any_column_needs_few_passes(spark, tiny_fetch, monkeypatch, wide):
    monkeypatch.setattr(order_stats, "BUCKETS", 64)
    rng = np.random.default_rng(3)
    values = [*map(float, np.exp(rng.normal(size=3000) * 40)), *map(float, rng.normal(size=3000)), *wide * 3]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    passes = []
    collect = type(df).collect
    monkeypatch.setattr(type(df), "collect", lambda self: passes.append(1) or collect(self))
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, ["x"], probs)["x"]
    assert len(passes) <= 4
    ordered = sorted(values)
    for p, q in zip(probs, got, strict=True):
        at = p * (len(ordered) - 1)
        low, high = ordered[int(at)], ordered[min(int(at) + 1, len(ordered) - 1)]
        assert q == low or q == pytest.approx(low + (high - low) * (at % 1), rel=1e-12)


def test_cuts_through_many_distinct_rows_of_one_key(spark):
    """20,000 distinct rows share a key, each listed once or twice; other keys lie around them."""
    df = spark.range(20_000).selectExpr("id", "5L AS h", "IF(id % 7 = 0, NULL, id % 7) AS x", "id % 3 AS copies")
    df = df.selectExpr("id", "h", "x", "explode(sequence(1, IF(copies = 0, 2, 1))) AS one").drop("one")
    around = spark.range(100).selectExpr("id", "IF(id < 40, 1L, 9L) AS h", "id AS x")
    rows = df.unionByName(around)
    n, cuts = rows.count(), [10, 7_000, 7_001, 20_000]
    labelled = order_stats.segment_rows(rows, "h", {0: cuts}, ["id", "x"])
    sizes = {r._segment: r["count"] for r in labelled.groupBy("_segment").count().collect()}
    assert sizes == {0: 10, 1: 6_990, 2: 1, 3: 12_999, 4: n - 20_000}
    assert labelled.drop("_segment").exceptAll(rows).count() == 0
    again = order_stats.segment_rows(rows.repartition(7), "h", {0: cuts}, ["id", "x"])
    assert again.exceptAll(labelled).count() == 0
