"""Size checks before anything is broadcast or brought to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side (rows) that is materialised and broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000


def materialize_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame | None:
    """Evaluate ``df`` once and return it as a local table if it has at most ``limit`` rows.

    Returns None when it is larger; the caller then keeps the lazy plan and lets Spark
    shuffle.  At most ``limit + 1`` rows are fetched to decide.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return df.sparkSession.createDataFrame(rows, df.schema)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """A broadcast hint on a materialised copy of ``df`` when it is proven small, else ``df``."""
    local = materialize_if_small(df, limit)
    return F.broadcast(local) if local is not None else df
