import numpy as np
import pytest

from tabprep.operators.joint_impute import impute_jointly
from tabprep.plans import exams


def agrees_with_itself(before, after, columns):
    """Every filled value equals its column's fit on the finished rows where the column had a value."""
    for j, c in enumerate(columns):
        gap = before[c].isna().to_numpy()
        others = [x for x in columns if x != c and after[x].notna().all()]
        design = np.column_stack([np.ones(len(after)), after[others].to_numpy()])
        weights = np.linalg.lstsq(design[~gap], after[c].to_numpy()[~gap], rcond=None)[0]
        assert np.abs(design[gap] @ weights - after[c].to_numpy()[gap]).max(initial=0) < 1e-5, c
        assert (after[c][~gap] == before[c][~gap]).all()


def both(df, columns, key):
    before = df.toPandas().sort_values(key, ignore_index=True)
    after = impute_jointly(df, columns).toPandas().sort_values(key, ignore_index=True)
    assert (after["filled"] == before[columns].isna().sum(axis=1)).all()
    return before, after


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_exam_results(spark, data_root, scale):
    df = exams.exam_results(spark, f"{data_root}/{scale}").select("student_id", *exams.SCORES)
    agrees_with_itself(*both(df, exams.SCORES, "student_id"), exams.SCORES)
    assert exams.completed_scores(spark, f"{data_root}/{scale}").columns == ["student_id", *exams.SCORES, "filled"]


def test_many_gaps_in_columns_of_different_size(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=400)
    values = np.column_stack([base, 1e6 + 1e4 * (base + rng.normal(size=400)), 1e-3 * rng.normal(size=400) + base / 500])
    values[rng.random(values.shape) < 0.3] = np.nan
    rows = [(i, *(None if np.isnan(v) else float(v) for v in row)) for i, row in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double")
    agrees_with_itself(*both(df, ["a", "b", "c"], "id"), ["a", "b", "c"])


def test_empty_constant_and_nan_columns(spark):
    rows = [(1, 2.0, 5, None), (2, float("nan"), 5, None), (3, 4.0, None, None), (4, None, None, None)]
    df = spark.createDataFrame(rows, "id int, x double, five int, none double")
    out = {r["id"]: r for r in impute_jointly(df, ["x", "five", "none"]).collect()}
    assert [out[i]["x"] for i in (1, 2, 3, 4)] == pytest.approx([2, 3, 4, 3])
    assert [out[i]["five"] for i in (1, 2, 3, 4)] == pytest.approx([5, 5, 5, 5])
    assert all(r["none"] is None for r in out.values())
    assert [out[i]["filled"] for i in (1, 2, 3, 4)] == [0, 1, 1, 2]
    assert impute_jointly(df.limit(0), ["x", "five"]).count() == 0
