"""Regression metrics as one aggregation: MAE, MSE, RMSE, R2, adjusted R2 and MAPE."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.numeric import DOUBLE_EPS


def adjusted_r2(r2: Column, n: Column, p: int) -> Column:
    """1 - (1 - r2)(n - 1)/(n - p - 1); null when n <= p + 1."""
    return F.when(n > p + 1, F.lit(1.0) - (F.lit(1.0) - r2) * (n - 1) / (n - p - 1))


def metric_aggregates(y: Column, pred: Column, p: int) -> list[Column]:
    """Aggregates n, mae, mse, rmse, r2, adjusted_r2, mape over rows with y and pred present."""
    both = y.isNotNull() & pred.isNotNull()
    yy, e = F.when(both, y.cast("double")), F.when(both, y.cast("double") - pred.cast("double"))
    n = F.count(e)
    mse = F.avg(e * e)
    sse, sst = F.sum(e * e), F.var_pop(yy) * n
    r2 = (F.when(n < 2, F.lit(None).cast("double"))
          .when(sst <= 0, F.when(sse <= 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - sse / sst))
    return [n.alias("n"), F.avg(F.abs(e)).alias("mae"), mse.alias("mse"), F.sqrt(mse).alias("rmse"),
            r2.alias("r2"), adjusted_r2(r2, n, p).alias("adjusted_r2"),
            F.avg(F.abs(e) / F.greatest(F.abs(yy), F.lit(DOUBLE_EPS))).alias("mape")]


def regression_metrics(df: DataFrame, y: str, pred: str, p: int, by: list[str] | None = None) -> DataFrame:
    """One row (per ``by`` group) of the six hold-out metrics and n; p is the feature count."""
    aggs = metric_aggregates(F.col(y), F.col(pred), p)
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def r2_by(df: DataFrame, y: str, pred: str, by: list[str]) -> DataFrame:
    """R2 per group (for cross-validation folds scored in one pass)."""
    e = F.col(y).cast("double") - F.col(pred).cast("double")
    n, sse, sst = F.count(F.lit(1)), F.sum(e * e), F.var_pop(F.col(y).cast("double")) * F.count(F.lit(1))
    r2 = (F.when(n < 2, F.lit(None).cast("double"))
          .when(sst <= 0, F.when(sse <= 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - sse / sst))
    return df.groupBy(*by).agg(r2.alias("r2"))
