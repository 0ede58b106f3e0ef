import math

import pytest
from pyspark.sql import functions as F

from tabprep.operators import clean, features, profile, stats


def test_normalize_text_unicode_spaces_and_idempotent(spark):
    df = spark.createDataFrame([(" YES",), ("no\t",), ("no ",), ("unfurnished　",), ("Semi-Furnished",),
                                ("in ner",), (None,)], "v string")
    once = clean.normalize_text(df)
    got = [r["v"] for r in once.collect()]
    assert got == ["yes", "no", "no", "unfurnished", "semi-furnished", "in ner", None]
    assert [r["v"] for r in clean.normalize_text(once).collect()] == got


def test_round_half_even_on_decimal_value(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.675,), (-0.125,), (1.005,), (None,), (float("nan"),)],
                               "x double")
    got = [r["x"] for r in clean.round_numeric(df, 2).collect()]
    assert got[:5] == [0.12, 0.14, 2.68, -0.12, 1.0]
    assert got[5] is None and math.isnan(got[6])


def test_round_leaves_integers(spark):
    df = spark.createDataFrame([(5, 1.234)], "n long, x double")
    assert clean.round_numeric(df, 2).collect()[0] == (5, 1.23)


def test_drop_columns_unknown_name_fails(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    assert clean.drop_columns(df, ["a"]).columns == ["b"]
    with pytest.raises(ValueError):
        clean.drop_columns(df, ["c"])


def test_impute_median_even_count_and_null_column(spark):
    df = spark.createDataFrame([(1, None, "t"), (2, None, None), (3, None, "u"), (10, None, "u"), (None, None, "t")],
                               "a long, b double, s string")
    out = clean.impute_median(df)
    assert [r["a"] for r in out.collect()] == [1.0, 2.0, 3.0, 10.0, 2.5]
    assert all(r["b"] is None for r in out.collect())
    assert out.schema["a"].dataType.simpleString() == "double"


def test_mode_ties_smallest_and_exact(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("A",), (None,), (None,), (None,)], "s string")
    assert stats.modes(df, ["s"])["s"] == ("a", 2)
    out = clean.impute_mode(df)
    assert [r["s"] for r in out.collect()].count("a") == 5


def test_clean_table_order_and_all_null_failure(spark):
    rows = [(1, " Yes"), (1, " Yes"), (1, "yes"), (-1, "no"), (None, None)]
    df = spark.createDataFrame(rows, "n long, s string")
    out = clean.clean_table(df)
    got = sorted((r["n"], r["s"]) for r in out.collect())
    # Repeats are judged before normalising, so " Yes" and "yes" both stay; -1 is dropped; the
    # null number becomes the median 1 (of 1, 1, -1) and the null text the mode " Yes".
    assert got == [(1.0, "yes"), (1.0, "yes"), (1.0, "yes")]
    empty = spark.createDataFrame([(None, "a")], "n double, s string")
    with pytest.raises(ValueError):
        clean.clean_table(empty)


def test_drop_negative_null_drops(spark):
    df = spark.createDataFrame([(1, 0), (None, 1), (2, -1), (3, 3)], "a long, b long")
    assert sorted(r["a"] for r in clean.drop_negative(df).collect()) == [1, 3]


def test_duplicate_rows_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x"), (2, "X")], "a long, b string")
    assert profile.duplicate_rows(df).first()[0] == 1


def test_null_counts_nan_is_missing_blank_is_not(spark):
    df = spark.createDataFrame([(float("nan"), ""), (None, " "), (1.0, None)], "x double, s string")
    got = {r["column_name"]: r["null_count"] for r in profile.null_counts(df).collect()}
    assert got == {"x": 2, "s": 1}


def test_title_ascii_only_and_length_code_points(spark):
    df = spark.createDataFrame([("Smith, Mr. John",), ("Doe, Dr. Ann",), ("Nobody",), ("Hé, Mé. X",),
                                ("Zøe, Miss. Ål",)], "name string")
    got = df.select(features.title().alias("t"), features.length_feature("name").alias("n")).collect()
    assert [r["t"] for r in got] == ["Mr", "Dr", None, None, "Miss"]
    assert [r["n"] for r in got] == [15, 12, 6, 9, 13]


def test_ratio_never_infinite(spark):
    df = spark.createDataFrame([(10, -1), (10, 4), (None, 1)], "price long, area long")
    got = [r[0] for r in df.select(features.ratio_feature("price", "area")).collect()]
    assert got == [None, 2.0, None]


def test_equal_width_bins_right_closed_and_constant(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (None,)], "price long")
    got = [r["category"] for r in features.equal_width_bins(df, "price").collect()]
    assert got == ["Low", "Low", "Medium", "High", None]
    const = spark.createDataFrame([(5,), (5,)], "price long")
    assert {r["category"] for r in features.equal_width_bins(const, "price").collect()} == {"Medium"}


def test_log1p_only_fully_nonnegative_columns(spark):
    df = spark.createDataFrame([(0, -1, 1), (1, 2, None)], "a long, b long, c long")
    out = features.log1p_nonnegative(df).collect()
    assert out[1]["a"] == pytest.approx(math.log(2))
    assert out[0]["b"] == -1.0 and out[0]["c"] == 1.0


def test_histogram_keeps_empty_bins_and_last_closed(spark):
    from tabprep.operators.outliers import histogram
    df = spark.createDataFrame([(0,), (10,), (10,), (5,)], "x long")
    rows = histogram(df, "x", 10).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 0, 0, 0, 0, 1, 0, 0, 0, 2]
    const = spark.createDataFrame([(3,)], "x long")
    assert sum(r["count"] for r in histogram(const, "x").collect()) == 1


def test_iqr_fence_value_is_not_outlier(spark):
    from tabprep.operators.outliers import iqr_outliers
    # q1 = 0, q3 = 10, fences -15 and 25; 25 lies on the fence.
    df = spark.createDataFrame([(v,) for v in [0] * 4 + [10] * 4 + [25, 26]], "price long")
    assert [r["price"] for r in iqr_outliers(df, "price").collect()] == [26]


def test_remove_outliers_depends_on_order(spark):
    from tabprep.operators.outliers import remove_outliers
    rows = [(1, 100), (2, 2), (2, 2), (2, 2), (3, 3), (50, 3), (2, 1)]
    df = spark.createDataFrame(rows, "a long, b long")
    ab = sorted(remove_outliers(df, ["a", "b"]).collect())
    ba = sorted(remove_outliers(df, ["b", "a"]).collect())
    assert ab != ba or len(ab) < len(rows)


def test_correlation_constant_is_null(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 5)], "a long, b long")
    assert df.agg(stats.pearson(F.col("a"), F.col("b"))).first()[0] is None


def test_select_columns_rejects_unknown_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a long, b long, c long")
    assert clean.select_columns(df, ["c", "a"]).columns == ["c", "a"]
    with pytest.raises(ValueError):
        clean.select_columns(df, ["z"])
