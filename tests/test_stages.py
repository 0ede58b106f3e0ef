import pytest
from pyspark.sql import functions as F
from pyspark.ml import Pipeline, PipelineModel

from tabprep.operators.encode import auto_encode, feature_rows
from tabprep.operators.stages import (
    LabelEncoder, MedianImputer, MinMaxScaler, ModeImputer, OneHotEncoder, RobustScaler,
    StandardScaler, explode_onehot,
)


def test_standard_scaler_population_std_fitted_on_fit_rows(spark):
    fit = spark.createDataFrame([(1.0,), (3.0,)], "x double")
    apply = spark.createDataFrame([(1.0,), (3.0,), (5.0,), (None,)], "x double")
    got = [r["x"] for r in StandardScaler(inputCols=["x"]).fit(fit).transform(apply).collect()]
    assert got == [-1.0, 1.0, 3.0, None]


def test_constant_columns(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert [r["x"] for r in StandardScaler(inputCols=["x"]).fit(df).transform(df).collect()] == [0.0, 0.0]
    assert [r["x"] for r in MinMaxScaler(inputCols=["x"]).fit(df).transform(df).collect()] == [0.0, 0.0]
    assert [r["x"] for r in RobustScaler(inputCols=["x"]).fit(df).transform(df).collect()] == [0.0, 0.0]


def test_robust_scaler_median_maps_to_zero(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, 100]], "x long")
    got = [r["x"] for r in RobustScaler(inputCols=["x"]).fit(df).transform(df).collect()]
    assert got[2] == 0.0 and got[0] == pytest.approx(-1.0)


def test_label_encoder_sorted_exact_levels(spark):
    df = spark.createDataFrame([("male",), ("Male",), ("female",), (None,), (" male",)], "sex string")
    got = [r["sex"] for r in LabelEncoder(inputCols=["sex"]).fit(df).transform(df).collect()]
    # Code-point order: " male" < "Male" < "female" < "male".
    assert got == [3, 1, 2, None, 0]


def test_one_hot_unseen_and_null_are_zero(spark):
    fit = spark.createDataFrame([("S",), ("C",)], "p string")
    apply = spark.createDataFrame([(1, "S"), (2, "Q"), (3, None)], "id long, p string")
    model = OneHotEncoder(inputCols=["p"]).fit(fit)
    rows = explode_onehot(model.transform(apply), "p", model.levels()["p"], ["id"]).collect()
    got = {(r["id"], r["level"]): r["indicator"] for r in rows}
    assert got == {(1, "C"): 0, (1, "S"): 1, (2, "C"): 0, (2, "S"): 0, (3, "C"): 0, (3, "S"): 0}


def test_pipeline_save_and_reload(spark, tmp_path):
    df = spark.createDataFrame([(1.0, "a"), (None, "b"), (3.0, None), (4.0, "b")], "x double, s string")
    model = Pipeline(stages=[MedianImputer(inputCols=["x"]), StandardScaler(inputCols=["x"]),
                             ModeImputer(inputCols=["s"])]).fit(df)
    path = str(tmp_path / "stage")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    assert sorted(model.transform(df).collect()) == sorted(again.transform(df).collect())


def test_auto_encode_has_one_form_for_any_number_of_levels(spark):
    df = spark.createDataFrame([("yes", "a.b", "k"), ("no", "c d", "k"), ("yes", None, None)],
                               "flag string, kind string, const string")
    rows = auto_encode(df.withColumn("n", F.lit(1)).union(df.select("flag", F.lit("e-f"), "const", F.lit(2)))).collect()
    assert rows[0].asDict() == {"flag": 1, "n": 1, "indicators": []}
    assert [(r["flag"], r["indicators"]) for r in rows[1:4]] == [(0, ["kind_c d"]), (1, []), (1, ["kind_e-f"])]
    many = spark.range(100_000).select("id", F.format_string("v%06d", "id").alias("v"))
    encoded = auto_encode(many)
    assert encoded.columns == ["id", "indicators"]
    assert encoded.selectExpr("count_if(indicators = array('v_v' || lpad(id, 6, '0')))").first()[0] == 99_999
    assert feature_rows(many, "id").count() == 99_999


def test_large_vocabularies_are_saved_with_the_stage(spark, tmp_path):
    df = spark.range(100_000).select(F.format_string("v%06d", "id").alias("v"), "id")
    for encoder in (LabelEncoder, OneHotEncoder):
        model = encoder(inputCols=["v"]).fit(df)
        path = str(tmp_path / encoder.__name__)
        model.write().overwrite().save(path)
        again = type(model).load(path)
        assert again.values()["v"]["table"].startswith(path)
        code = "v" if encoder is LabelEncoder else "v_onehot.index"
        assert again.transform(df).where(F.col(code) != F.col("id")).count() == 0
        unseen = spark.createDataFrame([("zz",), (None,), ("v000007",)], "v string")
        assert sorted(again.transform(unseen).select(code).collect(), key=str) == [(7,), (None,), (None,)]
