import numpy as np

from tabprep.operators import approx


def test_approx_quartiles_rank_bound(spark):
    rng = np.random.default_rng(5)
    vals = [float(v) for v in rng.exponential(20, 20000)] + [float("nan")] * 10 + [None] * 10
    df = spark.createDataFrame([(v,) for v in vals], "fare double")
    row = approx.approx_quartiles(df, "fare").first()
    clean = np.sort([v for v in vals if v is not None and not np.isnan(v)])
    assert row["n"] == len(clean)
    for p, q in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
        assert q in set(clean)
        rank = np.searchsorted(clean, q)
        assert abs(rank - p * len(clean)) <= 0.001 * len(clean) + 1


def test_approx_distinct_within_two_percent(spark):
    df = spark.range(50000).selectExpr("cast(id % 37000 as string) as a", "cast(id as string) as b")
    got = {r["column_name"]: r["distinct_estimate"] for r in approx.approx_distinct(df, ["a", "b"]).collect()}
    assert abs(got["a"] - 37000) <= 0.02 * 37000
    assert abs(got["b"] - 50000) <= 0.02 * 50000


def test_approx_outliers_exact_for_returned_fences(spark):
    df = spark.createDataFrame([(float(v),) for v in list(range(100)) + [1000, 2000]], "fare double")
    row = approx.approx_iqr_outliers(df, "fare").first()
    exact = sum(1 for v in list(range(100)) + [1000, 2000] if v < row["lower"] or v > row["upper"])
    assert row["outliers"] == exact
