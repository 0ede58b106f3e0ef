import numpy as np
import pytest

from tabprep.operators.stages import MedianImputerModel
from tabprep.plans import survival


def area_under_roc(score, label):
    order = np.argsort(score, kind="stable")
    ranks = np.empty(len(score))
    ranks[order] = np.arange(1, len(score) + 1)
    positive = label == 1
    return (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()


def test_scores_of_new_passengers(spark, data_root, tmp_path):
    rows = survival.survival_scores(spark, f"{data_root}/sf0.01", str(tmp_path)).toPandas()
    assert rows.probability.between(0, 1).all() and not rows.duplicated(["file_name", "line_no"]).any()
    known = rows[rows.survived.notna()]
    assert area_under_roc(known.probability.to_numpy(), known.survived.to_numpy()) >= 0.7
    assert abs(known.probability.mean() - known.survived.mean()) < 0.1
    assert spark.read.parquet(f"{tmp_path}/quality").first()["value"] >= 0.7


def test_missing_and_unseen_values_get_a_score(spark, data_root):
    known = spark.read.parquet(f"{data_root}/sf0.001/passengers.parquet")
    model = survival.survival_model().fit(known)
    odd = spark.createDataFrame([(None,) * len(known.columns), (1, None, 9, "x", "?", -1.0, None, 2, "t", float("nan"), "", "Z")],
                                known.schema)
    assert model.transform(odd).select("_probability").count() == 2
    assert all(0 <= r[0][1] <= 1 for r in model.transform(odd).select("_probability").collect())


def test_model_fits_on_stored_features(spark, data_root):
    """Exact medians fill the gaps, and scores are those of the whole pipeline fitted at once."""
    known = spark.read.parquet(f"{data_root}/sf0.001/passengers.parquet")
    model = survival.fit_survival(known)
    rows = known.toPandas()
    medians = {"_age": rows.age[rows.age >= 0].median(), "_log_fare": np.log1p(rows.fare[rows.fare >= 0]).median()}
    fitted = next(s.values() for s in model.stages if isinstance(s, MedianImputerModel))
    assert fitted == pytest.approx(medians)
    scores = [[r[0][1] for r in m.transform(known.orderBy("passenger_id", "name")).select("_probability").collect()]
              for m in (model, survival.survival_model().fit(known))]
    assert np.allclose(*scores, atol=1e-4)
