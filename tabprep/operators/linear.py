"""Linear regression families fitted from co-moments aggregated in Spark.

One aggregation returns, per group (a fold, a split side), the row count, the means and the
centred cross-product matrix of the features and the target.  Spark computes these with its
numerically stable covariance aggregates and partial aggregation, so the pass is as cheap as a
``groupBy().agg()`` and its output is a p x p matrix per group, independent of the row count.

Every least-squares, ridge, lasso and elastic-net fit then needs only those matrices: the
training set of a fold is the merge of the other folds' moments, and the error of a fit on a
held-out group follows from that group's moments too.  All cross-validation for the linear
models therefore costs a single pass over the data.  The p x p solves run on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Row count, means and centred cross-products (sum of (x - mean)(x - mean)^T)."""

    n: int
    mean: np.ndarray
    cross: np.ndarray

    def merge(self, other: "Moments") -> "Moments":
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        d = other.mean - self.mean
        mean = self.mean + d * (other.n / n)
        cross = self.cross + other.cross + np.outer(d, d) * (self.n * other.n / n)
        return Moments(n, mean, cross)


def merge_all(parts) -> Moments:
    out = None
    for p in parts:
        out = p if out is None else out.merge(p)
    return out


def comoments(df: DataFrame, columns: list[Column], group: list[str] | None = None) -> dict:
    """Moments of ``columns`` (features then target) per group key tuple, in one aggregation."""
    k = len(columns)
    named = df.select(*(group or []), *[c.cast("double").alias(f"_m{i}") for i, c in enumerate(columns)])
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(f"_m{i}").alias(f"_a{i}") for i in range(k)]
    aggs += [F.covar_pop(f"_m{i}", f"_m{j}").alias(f"_c{i}_{j}") for i in range(k) for j in range(i, k)]
    grouped = named.groupBy(*(group or [])).agg(*aggs) if group else named.agg(*aggs)
    out = {}
    for r in grouped.collect():
        n = int(r["_n"])
        mean = np.array([r[f"_a{i}"] or 0.0 for i in range(k)], dtype=float)
        cross = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                cross[i, j] = cross[j, i] = (r[f"_c{i}_{j}"] or 0.0) * n
        out[tuple(r[g] for g in (group or []))] = Moments(n, mean, cross)
    return out


@dataclass
class LinearFit:
    intercept: float
    weights: np.ndarray

    def predict(self, features: list[Column]) -> Column:
        """Prediction as a column expression (stays inside generated code)."""
        expr = F.lit(float(self.intercept))
        for w, x in zip(self.weights, features):
            expr = expr + F.lit(float(w)) * x.cast("double")
        return expr

    def sse(self, m: Moments) -> float:
        """Sum of squared errors of this fit over the rows summarised by ``m``."""
        p = len(self.weights)
        cxx, cxy, cyy = m.cross[:p, :p], m.cross[:p, p], m.cross[p, p]
        w = self.weights
        centred = cyy - 2 * w @ cxy + w @ cxx @ w
        bias = m.mean[p] - self.intercept - w @ m.mean[:p]
        return float(max(centred, 0.0) + m.n * bias * bias)


def _split(m: Moments):
    p = len(m.mean) - 1
    return p, m.cross[:p, :p], m.cross[:p, p], m.mean[:p], m.mean[p]


def fit_ols(m: Moments) -> LinearFit:
    """Least squares with an unpenalised intercept (minimum-norm solution if rank-deficient)."""
    p, cxx, cxy, mx, my = _split(m)
    scale = np.sqrt(np.where(np.diag(cxx) > 0, np.diag(cxx), 1.0))
    a = cxx / np.outer(scale, scale)
    w = np.linalg.lstsq(a, cxy / scale, rcond=None)[0] / scale
    return LinearFit(float(my - w @ mx), w)


def fit_ridge(m: Moments, alpha: float = 1.0) -> LinearFit:
    """Minimises SSE + alpha * sum(w^2) on the raw features; intercept unpenalised."""
    p, cxx, cxy, mx, my = _split(m)
    w = np.linalg.solve(cxx + alpha * np.eye(p), cxy)
    return LinearFit(float(my - w @ mx), w)


def fit_elastic_net(m: Moments, alpha: float, l1_ratio: float, tol: float = 1e-13,
                    max_sweeps: int = 1_000_000) -> LinearFit:
    """Minimises SSE/(2n) + alpha*r*|w|_1 + alpha*(1-r)/2*|w|^2 by coordinate descent.

    Works on the centred Gram matrix, so each sweep costs O(p^2) regardless of the row count;
    l1_ratio = 1 is the lasso.
    """
    p, cxx, cxy, mx, my = _split(m)
    n = m.n
    g, c = cxx / n, cxy / n
    l1, l2 = alpha * l1_ratio, alpha * (1.0 - l1_ratio)
    w = np.zeros(p)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            if g[j, j] <= 0:
                continue
            rho = c[j] - g[j] @ w + g[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (g[j, j] + l2)
            biggest = max(biggest, abs(new - w[j]) * np.sqrt(g[j, j]))
            w[j] = new
        if biggest <= tol * max(1.0, np.sqrt(max(m.cross[p, p] / n, 0.0))):
            break
    return LinearFit(float(my - w @ mx), w)


def r2_from(sse: float, sst: float, n: int) -> float | None:
    """1 - SSE/SST; a constant target gives 1 if the fit is exact, else 0; None under 2 rows."""
    if n < 2:
        return None
    if sst <= 0:
        return 1.0 if sse <= 0 else 0.0
    return float(1.0 - sse / sst)
