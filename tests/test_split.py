import pytest
from pyspark.sql import functions as F

from tabprep.operators import split


def _rows(spark, n=137, copies=9):
    data = [(i, i % 3, f"name {i}") for i in range(n)] + [(999, 1, "copy")] * copies
    return spark.createDataFrame(data, "id long, label long, name string")


def test_random_split_exact_size_and_complete(spark):
    df = _rows(spark)
    out = split.random_split(df, 0.2, 42)
    n = df.count()
    assert out.where("split = 'test'").count() == -(-n // 5)
    assert sorted(out.drop("split").collect()) == sorted(df.collect())


def test_split_membership_ignores_partitioning(spark):
    df = _rows(spark)
    a = split.random_split(df.repartition(1), 0.2, 42)
    b = split.random_split(df.repartition(7, "name"), 0.2, 42)
    assert sorted(a.collect()) == sorted(b.collect())


def test_seed_changes_membership(spark):
    df = _rows(spark, copies=0)
    a = {r["id"] for r in split.random_split(df, 0.2, 42).where("split = 'test'").collect()}
    b = {r["id"] for r in split.random_split(df, 0.2, 7).where("split = 'test'").collect()}
    assert a != b


def test_test_size_is_exact_ceiling():
    assert split.test_size(35, 0.2) == 7
    assert split.test_size(36, 0.2) == 8
    assert split.test_size(5, 0.2) == 1


def test_stratified_quotas_largest_remainder():
    assert split.stratified_quotas({0: 549, 1: 342}, 0.2) == {0: 110, 1: 69}
    assert split.stratified_quotas({"a": 1, "b": 1, "c": 1}, 0.5) == {"a": 1, "b": 1, "c": 0}


def test_stratified_split_counts(spark):
    data = [(i, 0) for i in range(549)] + [(1000 + i, 1) for i in range(342)]
    df = spark.createDataFrame(data, "id long, survived long")
    out = split.stratified_split(df, "survived", 0.2, 42)
    counts = {(r["survived"], r["split"]): r["count"] for r in out.groupBy("survived", "split").count().collect()}
    assert counts == {(0, "test"): 110, (0, "train"): 439, (1, "test"): 69, (1, "train"): 273}


def test_one_row_class(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 1), (5, 1)], "id long, c long")
    out = split.stratified_split(df, "c", 0.2, 42)
    assert out.where("split = 'test'").count() == 1


def test_kfold_sizes_first_folds_larger(spark):
    df = spark.range(23).withColumnRenamed("id", "k")
    out = split.kfold(df, 5, 42)
    sizes = [r["count"] for r in out.groupBy("fold").count().orderBy("fold").collect()]
    assert sizes == [5, 5, 5, 4, 4]


def test_repeated_kfold_repeats_differ(spark):
    df = spark.range(50).withColumnRenamed("id", "k")
    out = split.repeated_kfold(df, 5, 2, 42)
    assert out.count() == 100
    a = {r["k"]: r["fold"] for r in out.where("repeat = 0").collect()}
    b = {r["k"]: r["fold"] for r in out.where("repeat = 1").collect()}
    assert a != b
    for rep in (0, 1):
        sizes = [r["count"] for r in out.where(F.col("repeat") == rep).groupBy("fold").count().collect()]
        assert sorted(sizes) == [10] * 5


def test_train_valid_test_sizes(spark):
    df = spark.range(101).withColumnRenamed("id", "k")
    out = split.train_valid_test_split(df, 0.2, 0.25, 42)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"test": 21, "valid": 20, "train": 60}


def test_identical_rows_without_key(spark):
    df = spark.createDataFrame([(1, "x")] * 10 + [(2, "y")] * 3, "a long, b string")
    out = split.random_split(df, 0.2, 42)
    assert out.where("split = 'test'").count() == 3
    assert out.count() == 13


def test_contiguous_folds_follow_position(spark):
    df = spark.range(12).withColumnRenamed("id", "pos").withColumn("v", F.col("pos") * 2)
    out = {r["pos"]: r["fold"] for r in split.contiguous_folds(df, "pos", 5).collect()}
    # Sizes 3, 3, 2, 2, 2: the first 12 mod 5 folds are one row larger.
    assert [out[i] for i in range(12)] == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]


def test_null_class_is_its_own_stratum(spark):
    data = [(i, 0) for i in range(40)] + [(100 + i, 1) for i in range(30)] + [(200 + i, None) for i in range(30)]
    df = spark.createDataFrame(data, "id long, c long")
    out = split.stratified_split(df, "c", 0.2, 42)
    counts = {(r["c"], r["split"]): r["count"] for r in out.groupBy("c", "split").count().collect()}
    assert counts == {(0, "test"): 8, (0, "train"): 32, (1, "test"): 6, (1, "train"): 24,
                      (None, "test"): 6, (None, "train"): 24}
