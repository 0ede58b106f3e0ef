"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.session import stored



def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every end of ``edges``, two columns of longs.

    Alternates two steps until nothing changes: each node ties its larger neighbours to the
    smallest it knows, then its smaller ones.  Every component ends as a star around its smallest
    node.  Minima are aggregated before they are joined back, so a node of any degree is spread.
    """
    pairs = edges.toDF("a", "b").where("a <> b")
    pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        pairs = stored(small.select("a", F.col("least").alias("b"))
                       .unionByName(small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                       .distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
