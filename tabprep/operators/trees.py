"""Gradient-boosted regression trees on ``pyspark.ml``.

Every round adds a shallow tree, grown level by level over the distributed rows.  There are at least as
many bins as the feature with the most values needs, and as many as keep Spark from looking for
splits in a sample of the rows only (``bins_needed``), so every value can be split from the next.
"""

from __future__ import annotations

from math import isqrt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.session import stored

# Training rows per partition; small training sets are packed into few partitions so that each
# of the many training passes a tree needs runs as few tasks as the data warrants.
ROWS_PER_PARTITION = 200_000
# Rounds after which what is left to learn is written down.
ROUNDS_KEPT = 10


def bins_needed(df: DataFrame, features: list[str]) -> int:
    """One bin per distinct value of the feature that has the most, and at least the root of the rows.

    With fewer, Spark samples the rows for split candidates and misses rare values.
    """
    rows, *distinct = df.agg(F.count("*"), *[F.count_distinct(F.col(c)) for c in features]).first()
    return max(2, isqrt(rows) + 1, *distinct)


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Append the feature vector column the tree learners read."""
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(df)


def training_frame(df: DataFrame, features: list[str], rows: int) -> DataFrame:
    """Assembled training rows, packed into about one partition per ROWS_PER_PARTITION rows."""
    parts = max(1, -(-rows // ROWS_PER_PARTITION))
    packed = df.coalesce(parts) if parts < df.rdd.getNumPartitions() else df
    return assemble(packed, features)


def _gigabytes(text: str) -> float:
    units = {"k": 1 / 1024 ** 2, "m": 1 / 1024, "g": 1.0, "t": 1024.0}
    text = text.strip().lower().rstrip("b")
    return float(text[:-1]) * units[text[-1]] if text[-1] in units else float(text) / 1024 ** 3


def fit_threads(spark, most: int = 8, gigabytes_per_fit: float = 2.0) -> int:
    """How many fits to run at once.

    In local mode every fit shares the one JVM heap, so concurrency follows
    ``spark.driver.memory`` (one fit per two gigabytes, at least one); on a cluster the fits'
    tasks spread over the executors and ``most`` fits run at once.
    """
    conf = spark.sparkContext.getConf()
    if not spark.sparkContext.master.startswith("local"):
        return most
    heap = _gigabytes(conf.get("spark.driver.memory", "1g"))
    return max(1, min(most, int(heap // gigabytes_per_fit)))


class BoostedTrees:
    """Boosted trees on top of the mean target."""

    def __init__(self, model: GBTRegressionModel, start: float):
        self.model, self.start = model, start

    def transform(self, df: DataFrame) -> DataFrame:
        return (self.model.transform(df).withColumn("predicted", F.col("_raw") + F.lit(self.start))
                .drop("_raw"))


def gradient_boosting(df: DataFrame, label: str, bins: int, rounds: int = 100, depth: int = 3, rate: float = 0.1,
                      seed: int = 42) -> BoostedTrees:
    """Boosting on squared error from the mean target, over any number of rows with ``features``.

    Every round fits a tree of ``depth`` to what is left and takes the share ``rate`` of it.
    (Spark's own booster takes the first tree whole.)
    """
    start = df.agg(F.avg(F.col(label).cast("double"))).first()[0]
    left = df.select("features", (F.col(label).cast("double") - F.lit(start)).alias("_left"))
    learner = DecisionTreeRegressor(labelCol="_left", featuresCol="features", predictionCol="_step",
                                    maxDepth=depth, maxBins=bins, seed=seed)
    trees = []
    for i in range(rounds):
        left = stored(left) if i % ROUNDS_KEPT == 0 else left
        trees.append(learner.fit(left))
        left = trees[-1].transform(left).select("features", (F.col("_left") - rate * F.col("_step")).alias("_left"))
    context = df.sparkSession.sparkContext
    regression = context._jvm.org.apache.spark.ml.regression
    models = context._gateway.new_array(regression.DecisionTreeRegressionModel, rounds)
    shares = context._gateway.new_array(context._jvm.double, rounds)
    for i, tree in enumerate(trees):
        models[i], shares[i] = tree._java_obj, rate
    model = GBTRegressionModel(regression.GBTRegressionModel("boosted", models, shares))
    return BoostedTrees(model.setFeaturesCol("features").setPredictionCol("_raw"), start)
