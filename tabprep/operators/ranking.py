"""Row numbers in a global order without funnelling the table through one task."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.operators.sizing import materialize_if_small

# Tables up to this many rows are numbered with one local window after materialising them.
LOCAL_RANK_LIMIT = 200_000


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Append ``name``, the 1-based position of each row in ``order`` (which must be total).

    Small inputs (frequency tables, per-column reports) are materialised and numbered with a
    window.  Large inputs are range-sorted across all tasks; each task's row count gives its
    offset, and a row's rank is its task offset plus its index inside the task.
    """
    local = materialize_if_small(df, LOCAL_RANK_LIMIT)
    if local is not None:
        return local.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    ordered = (df.orderBy(*order)
               .withColumn("_task", F.spark_partition_id())
               .withColumn("_id", F.monotonically_increasing_id())
               .persist(StorageLevel.MEMORY_AND_DISK))
    per_task = ordered.groupBy("_task").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = {}, 0
    for row in sorted(per_task, key=lambda r: r["_task"]):
        offsets[row["_task"]] = running
        running += row["_n"]
    offset = F.element_at(F.create_map(*[x for t, o in offsets.items()
                                         for x in (F.lit(t), F.lit(o))]), F.col("_task"))
    index_in_task = F.col("_id") - F.shiftleft(F.col("_task").cast("long"), 33)
    # Same type as the local path; an ANSI cast fails loudly past 2^31 rows instead of wrapping.
    return (ordered.withColumn(name, (offset + index_in_task + 1).cast("int"))
            .drop("_task", "_id"))
