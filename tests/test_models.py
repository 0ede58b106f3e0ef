import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.operators.learning import learning_curve
from tabprep.operators.selection import MODELS, ModelComparison, best_row
from tabprep.operators.trees import assemble, bins_needed, gradient_boosting

FEATURES = ["h", "a", "s"]


@pytest.fixture(scope="module")
def study(spark):
    rng = np.random.default_rng(11)
    h = np.round(rng.uniform(1, 10, 160), 1)
    a = np.clip(np.round(60 + 3.5 * h + rng.normal(0, 2, 160)), 0, 100)
    s = np.clip(np.round(45 + 5 * h + rng.normal(0, 2, 160)), 0, 100)
    y = np.round(35 + 5 * h + rng.normal(0, 2, 160))
    rows = [(float(x1), int(x2), int(x3), int(t)) for x1, x2, x3, t in zip(h, a, s, y)]
    rows += rows[:6] + [(None, 80, 80, 80)]  # repeats and an incomplete row
    return spark.createDataFrame(rows, "h double, a long, s long, y long")


@pytest.fixture(scope="module")
def comparison(study):
    return ModelComparison(study, FEATURES, "y", seed=42)


def test_split_sizes_shared(comparison):
    assert comparison.n_test() == 32  # ceil(0.2 * 160) of the complete distinct rows
    assert comparison.test_rows().count() == 32
    assert comparison.train_rows().count() == 128


def test_linear_cv_from_moments_equals_refits(comparison):
    rows = comparison.folded.collect()
    data = np.array([[r["h"], r["a"], r["s"], r["y"], r["kfold"]] for r in rows], dtype=float)
    scores = []
    for f in range(5):
        train, held = data[data[:, 4] != f], data[data[:, 4] == f]
        design = np.column_stack([np.ones(len(train)), train[:, :3]])
        coef = np.linalg.lstsq(design, train[:, 3], rcond=None)[0]
        pred = np.column_stack([np.ones(len(held)), held[:, :3]]) @ coef
        sse = np.sum((held[:, 3] - pred) ** 2)
        sst = np.sum((held[:, 3] - held[:, 3].mean()) ** 2)
        scores.append(1 - sse / sst)
    got = comparison.linear_cv("Linear Regression")["kfold"]
    assert sorted(got) == pytest.approx(sorted(scores), rel=1e-9)


def test_comparison_table_laws(comparison):
    rows = comparison.table()
    assert [r["model"] for r in rows] == MODELS
    for r in rows:
        assert r["r2"] >= 0.85, r
        assert r["rmse"] == pytest.approx(r["mse"] ** 0.5, abs=0.01)
        assert -1 <= r["kfold"] <= 1 and -1 <= r["repeated_cv"] <= 1
    best = best_row(rows)
    assert all(r["r2"] <= best["r2"] for r in rows)
    assert all(r["model_order"] > best["model_order"] for r in rows if r["r2"] == best["r2"] and r is not best)


def test_tree_predictions_within_training_range(comparison):
    preds = comparison.holdout_predictors(["Decision Tree", "Random Forest"])
    lo, hi = comparison.train_rows().agg(F.min("y"), F.max("y")).first()
    for p in preds.values():
        out = p.predict(comparison.test_rows()).agg(F.min("predicted"), F.max("predicted")).first()
        assert lo <= out[0] and out[1] <= hi


def test_best_row_ties_go_to_first_listed():
    rows = [dict(model_order=2, r2=0.9), dict(model_order=1, r2=0.9), dict(model_order=3, r2=0.5)]
    assert best_row(rows)["model_order"] == 1


def test_learning_curve_laws(spark, study):
    positioned = study.withColumn("_pos", F.monotonically_increasing_id())
    rows = learning_curve(positioned, "_pos", FEATURES, "y").collect()
    sizes = [r["train_size"] for r in rows]
    assert len(rows) == 5 and sizes == sorted(sizes) and len(set(sizes)) == 5
    assert sizes[-1] == 160 - 32
    assert all(r["train_r2"] >= 0.9 for r in rows)


def test_predictions_need_only_the_holdout(study):
    comparison = ModelComparison(study, FEATURES, "y", seed=42)
    comparison.holdout_predictors(["Linear Regression", "Decision Tree"])
    assert "holdout" in vars(comparison) and "folded" not in vars(comparison)


def test_boosting_sees_a_rare_value_in_many_rows(spark):
    rows = spark.range(40_000).select((F.col("id") % 100).cast("double").alias("h"), F.lit(50.0).alias("y"))
    rare = rows.union(spark.createDataFrame([(100.0, 1000.0)], rows.schema))
    model = gradient_boosting(assemble(rare, ["h"]), "y", bins_needed(rare, ["h"]), rounds=50)
    points = spark.createDataFrame([(99.0, 0.0), (100.0, 0.0)], rows.schema)
    usual, odd = (r["predicted"] for r in model.transform(assemble(points, ["h"])).orderBy("h").collect())
    assert abs(usual - 50) < 1 and odd > 900  # a constant rate leaves 0.9 ** 50 of the difference
