import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.operators import linear
from tabprep.operators.evaluate import regression_metrics


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3)) * [2.0, 10.0, 15.0] + [5.0, 80.0, 70.0]
    x[:, 2] = x[:, 1] * 0.9 + rng.normal(size=300)  # strongly correlated features
    y = 10 + x @ np.array([3.0, 0.4, 0.2]) + rng.normal(size=300)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, y double")
    m = linear.comoments(df, [F.col(c) for c in ["a", "b", "c", "y"]])[()]
    return x, y, df, m


def test_ols_matches_numpy(data):
    x, y, _, m = data
    fit = linear.fit_ols(m)
    design = np.column_stack([np.ones(len(y)), x])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    assert fit.intercept == pytest.approx(coef[0], rel=1e-8)
    assert fit.weights == pytest.approx(coef[1:], rel=1e-8)
    assert fit.sse(m) == pytest.approx(float(np.sum((y - design @ coef) ** 2)), rel=1e-8)


def test_ridge_closed_form(data):
    x, y, _, m = data
    fit = linear.fit_ridge(m, 1.0)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(3), xc.T @ yc)
    assert fit.weights == pytest.approx(w, rel=1e-9)
    assert fit.intercept == pytest.approx(y.mean() - x.mean(0) @ w, rel=1e-9)


@pytest.mark.parametrize("alpha,ratio", [(0.1, 1.0), (0.1, 0.5), (2.0, 1.0)])
def test_elastic_net_optimality(data, alpha, ratio):
    x, y, _, m = data
    fit = linear.fit_elastic_net(m, alpha, ratio)
    n = len(y)
    resid = y - fit.intercept - x @ fit.weights
    grad = -(x.T @ resid) / n + alpha * (1 - ratio) * fit.weights
    for g, w in zip(grad, fit.weights):
        if w != 0:
            assert g + alpha * ratio * np.sign(w) == pytest.approx(0.0, abs=1e-7)
        else:
            assert abs(g) <= alpha * ratio + 1e-7
    assert abs(resid.mean()) < 1e-8


def test_moments_merge_equals_whole(spark, data):
    _, _, df, m = data
    parts = linear.comoments(df.withColumn("g", (F.col("a") * 1000).cast("long") % 3),
                             [F.col(c) for c in ["a", "b", "c", "y"]], ["g"])
    merged = linear.merge_all(parts.values())
    assert merged.n == m.n
    assert merged.cross == pytest.approx(m.cross, rel=1e-9)


def test_metrics_rules(spark):
    df = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "y double, p double")
    r = regression_metrics(df, "y", "p", 1).first()
    assert r["r2"] == 1.0 and r["adjusted_r2"] is None and r["mape"] == 0.0
    df = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "y double, p double")
    assert regression_metrics(df, "y", "p", 1).first()["r2"] == 0.0
    df = spark.createDataFrame([(0.0, 1.0), (2.0, 2.0), (4.0, 3.0), (6.0, 6.0)], "y double, p double")
    r = regression_metrics(df, "y", "p", 1).first()
    assert r["mae"] == pytest.approx(0.5) and r["mse"] == pytest.approx(0.5)
    assert r["r2"] == pytest.approx(1 - 2 / 20)
    assert r["adjusted_r2"] == pytest.approx(1 - (2 / 20) * 3 / 2)
    assert r["mape"] == pytest.approx((1 / 2.220446049250313e-16 + 0 + 0.25 + 0) / 4)
