"""Training-set preparation and preprocessing against independent computations."""

import math
import re

import numpy as np
import pandas as pd
import pytest

from tabprep.operators import transform
from tabprep.operators.transform import transform_table
from tabprep.plans import recipes


@pytest.fixture(scope="module")
def raw(tiny_dir):
    return pd.read_parquet(f"{tiny_dir}/passengers.parquet")


@pytest.fixture(scope="module")
def outputs(spark, tiny_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("prepared"))
    recipes.prepare_passengers(spark.read.parquet(f"{tiny_dir}/passengers.parquet"), out_dir=out)
    names = ["prepared", "clean", "features_train", "features_test", "target_train", "target_test", "class_counts"]
    return {n: spark.read.parquet(f"{out}/{n}").toPandas() for n in names}


def codes(values):
    levels = sorted(values.dropna().unique())
    return values.map({v: i for i, v in enumerate(levels)})


def test_prepared_columns(raw, outputs):
    df = raw.drop_duplicates().set_index("passenger_id").sort_index()
    got = outputs["prepared"].set_index("passenger_id").sort_index()
    assert got.index.is_unique and got.index.equals(df.index)
    fare = df.fare.median()
    port = sorted(df.embarked.dropna().mode())[0]
    title = df.name.map(lambda n: m[1] if (m := re.search(r" ([A-Za-z]+)\.", n)) else None)
    family = df.sib_sp + df.parch + 1
    expected = {"survived": df.survived, "pclass": df.pclass, "sex": codes(df.sex), "age": df.age.fillna(fare),
                "fare": df.fare.fillna(fare), "embarked": codes(df.embarked.fillna(port)), "family_size": family,
                "is_alone": (family == 1).astype(int), "title": codes(title)}
    for c, values in expected.items():
        assert np.allclose(got[c].astype(float), values.astype(float), equal_nan=True), c
    train = got[got.split == "train"]
    for c in ("age", "fare", "family_size"):
        assert np.allclose(got[f"{c}_scaled"], (got[c] - train[c].mean()) / train[c].std(ddof=0))


def test_split_keeps_classes_and_files_can_be_joined(outputs):
    got = outputs["prepared"]
    test = got[got.split == "test"]
    assert len(test) == math.ceil(0.2 * len(got))
    for survived, rows in got.groupby("survived"):
        assert abs((test.survived == survived).sum() - 0.2 * len(rows)) <= 1
    for side in ("train", "test"):
        joined = outputs[f"features_{side}"].merge(outputs[f"target_{side}"], on="passenger_id", validate="1:1")
        own = got[got.split == side].set_index("passenger_id")
        assert len(joined) == len(own)
        assert (joined.set_index("passenger_id").survived.sort_index() == own.survived.sort_index()).all()
    counts = outputs["class_counts"].set_index(["split", "survived"]).row_count
    assert counts.sort_index().equals(got.groupby(["split", "survived"]).size().rename("row_count").astype("int64"))


def transformed(df):
    """The transformation of numeric columns, one after the other, as its steps are defined."""
    out = {}
    for c in df.select_dtypes("number"):
        x = df[c].astype(float)
        x = x.fillna(x.median())
        if x.notna().any():
            q1, m, q3 = np.percentile(x, [25, 50, 75])
            y = (x - m) / ((q3 - q1) or (x.max() - x.min()) or 1)
            x = np.log1p(y) if x.min() == m else y
        out[c] = x
    return pd.DataFrame(out)


@pytest.mark.parametrize("name", ["listings", "passengers"])
def test_transformation_of_both_tables(spark, tiny_dir, name):
    df = pd.read_parquet(f"{tiny_dir}/{name}.parquet")
    expected = transformed(df)
    got = recipes.transform_tables(spark, tiny_dir).where(f"table_name = '{name}'").toPandas()
    assert len(got) == len(df)
    for c in expected:
        assert np.allclose(np.sort(got[c].astype(float)), np.sort(expected[c]), equal_nan=True), c
    if name == "listings":
        ratio = np.where(np.isclose(expected.area, -1), np.nan, expected.price / (expected.area + 1))
        assert np.allclose(np.sort(got.price_per_area.astype(float)), np.sort(ratio), equal_nan=True)
        assert got.family_size.isna().all() and got.name_length.isna().all()
    else:
        assert np.allclose(np.sort(got.family_size.astype(float)), np.sort(expected.sib_sp + expected.parch + 1))
        assert sorted(got.name_length) == sorted(df.name.str.len()) and got.price.isna().all()
    first = expected.iloc[:, 0]
    width = (first.max() - first.min()) / 3
    assert (got.category == "Low").sum() == (first <= first.min() + width).sum()


def test_transformation_of_odd_columns(spark):
    rows = [(7.0, 1, None), (7.0, 1, None), (7.0, 5, None), (None, 1, None), (7.0, 1, None)]
    out = transform_table(spark.createDataFrame(rows, "same double, mostly long, none double")).collect()
    assert [r["same"] for r in out] == [0.0] * 5 and {r["none"] for r in out} == {None}
    assert [r["mostly"] for r in out] == pytest.approx([0, 0, math.log(2), 0, 0])  # quartiles agree: the range counts


@pytest.mark.parametrize("name", ["listings", "passengers"])
def test_preprocessing_keeps_what_passes_each_step(spark, tiny_dir, tmp_path, name):
    df = pd.read_parquet(f"{tiny_dir}/{name}.parquet").drop_duplicates()
    numbers = list(df.select_dtypes("number"))
    for c in numbers:
        df[c] = df[c].fillna(df[c].median())
    df = df[(df[numbers] >= 0).all(axis=1)]
    for c in numbers:
        q1, q3 = np.percentile(df[c], [25, 75])
        df = df[(df[c] >= q1 - 1.5 * (q3 - q1)) & (df[c] <= q3 + 1.5 * (q3 - q1))]
    out = recipes.preprocess_table(spark.read.parquet(f"{tiny_dir}/{name}.parquet"), str(tmp_path)).toPandas()
    assert len(out) == len(df)
    rounded = df[numbers].round(2)
    for c, values in transformed(rounded).items():
        assert np.allclose(np.sort(out[c].astype(float)), np.sort(values)), c
    tests = math.ceil(0.2 * len(df))
    assert out.split.value_counts().to_dict() == {
        "test": tests, "valid": math.ceil(0.25 * (len(df) - tests)),
        "train": len(df) - tests - math.ceil(0.25 * (len(df) - tests))}
    levels = {f[:f.index("_")] for row in out.indicators for f in row}
    assert levels == ({"furnishingstatus"} if name == "listings" else {"name", "ticket", "cabin", "embarked"})
    assert len(spark.read.parquet(f"{tmp_path}/cleaned").columns) == out.shape[1]


def test_preprocessing_looks_for_repeats_once(spark, tmp_path, monkeypatch):
    """The report's count of repeats and the cleaned table come from the same grouping of whole rows."""
    rows = [(i % 50, f"t{i % 50}", float(i % 50)) for i in range(120)] + [(7, None, None)] * 3
    df = spark.createDataFrame(rows, "price long, kind string, area double")

    def refuse(self, *columns):
        raise AssertionError("whole rows are grouped again")

    monkeypatch.setattr(type(df), "dropDuplicates", refuse)
    out = recipes.preprocess_table(df, str(tmp_path))
    assert out.count() == 51
    report = spark.read.parquet(f"{tmp_path}/quality").collect()
    assert {(r["row_count"], r["duplicate_rows"]) for r in report} == {(123, 72)}


def test_transformation_searches_only_filled_columns_again(spark, monkeypatch):
    searched = []
    search = transform.exact_quantiles
    monkeypatch.setattr(transform, "exact_quantiles",
                        lambda df, columns, probs: searched.append(columns) or search(df, columns, probs))
    rows = [(float(i), None if i % 3 else float(i * i)) for i in range(30)]
    df = spark.createDataFrame(rows, "whole double, gaps double")
    expected = transformed(df.toPandas())
    got = transform_table(df).toPandas()
    assert searched == [["whole", "gaps"], ["gaps"]]
    for c in expected:
        assert np.allclose(np.sort(got[c]), np.sort(expected[c])), c
