"""Regression jobs over the ``study_log`` table: exam score from three study features.

All jobs prepare the rows the same way (exact repeats and incomplete rows removed) and, where
they hold rows out, share one seeded split, so their results line up with the comparison.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators import linear, stats
from tabprep.operators.features import polynomial_terms
from tabprep.operators.learning import learning_curve
from tabprep.operators.selection import MODELS, ModelComparison, best_row, prepare_rows
from tabprep.session import stored
from tabprep.sources.tables import load_table, with_table_position

TABLE = "study_log"
FEATURES = ["study_hours", "attendance", "assignment_score"]
TARGET = "exam_score"
COMPARISON_SCHEMA = ("model_order int, model string, mae double, mse double, rmse double, r2 double, "
                     "adjusted_r2 double, mape double, kfold double, repeated_cv double")


def study_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, TABLE)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of features, after dropping exact repeats."""
    return stats.correlation_matrix(study_log(spark, data_dir).dropDuplicates(), FEATURES)


def _in_sample(spark: SparkSession, data_dir: str, fit) -> DataFrame:
    rows = prepare_rows(study_log(spark, data_dir), FEATURES, TARGET)
    m = linear.comoments(rows, [F.col(c) for c in FEATURES + [TARGET]])[()]
    model = fit(m)
    sse = model.sse(m)
    r2 = linear.r2_from(sse, m.cross[-1, -1], m.n)
    out = [("intercept", float(model.intercept))] + list(zip(FEATURES, map(float, model.weights)))
    out += [("r2", _opt(r2)), ("rmse", float(sse / m.n) ** 0.5 if m.n else None)]
    return spark.createDataFrame(out, "term string, value double")


def _opt(x):
    return None if x is None else float(x)


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares intercept and weights over all prepared rows, with in-sample r2, rmse."""
    return _in_sample(spark, data_dir, linear.fit_ols)


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _in_sample(spark, data_dir, lambda m: linear.fit_ridge(m, 1.0))


def lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _in_sample(spark, data_dir, lambda m: linear.fit_elastic_net(m, 0.1, 1.0))


def elastic_net_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _in_sample(spark, data_dir, lambda m: linear.fit_elastic_net(m, 0.1, 0.5))


def polynomial_fit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, in-sample r2 and rmse of least squares on all degree-two terms."""
    rows = prepare_rows(study_log(spark, data_dir), FEATURES, TARGET)
    terms = [e for _, e in polynomial_terms(FEATURES)[1:]]
    m = linear.comoments(rows, terms + [F.col(TARGET)])[()]
    fit = linear.fit_ols(m)
    sse = fit.sse(m)
    r2 = linear.r2_from(sse, m.cross[-1, -1], m.n)
    return spark.createDataFrame([(m.n, _opt(r2), float(sse / m.n) ** 0.5 if m.n else None)],
                                 "n bigint, r2 double, rmse double")


def polynomial_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All degree-two monomials of the three features with a constant, per row."""
    terms = polynomial_terms(FEATURES, ["h", "a", "s"])
    named = [e.alias("as_" if n == "as" else n) for n, e in terms]
    return study_log(spark, data_dir).select(*named, TARGET)


def regression_assumptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of linearity, normal residuals, constant variance and multicollinearity.

    They come from co-moments of the features, the target and the squared residual.
    """
    rows = prepare_rows(study_log(spark, data_dir), FEATURES, TARGET)
    terms = [e for _, e in polynomial_terms(FEATURES)[1:]]
    moments = linear.comoments(rows, [*terms, F.col(TARGET)])[()]

    def explained(m: linear.Moments, columns: list[int]) -> float | None:
        """R2 of least squares on the first of ``columns``, the last being the target."""
        own = linear.Moments(m.n, m.mean[columns], m.cross[np.ix_(columns, columns)])
        total = own.cross[-1, -1]
        return 1 - linear.fit_ols(own).sse(own) / total if total > 0 else None

    last = len(terms)
    plain = [0, 1, 2, last]
    fit = linear.fit_ols(linear.Moments(moments.n, moments.mean[plain], moments.cross[np.ix_(plain, plain)]))
    e = F.col(TARGET) - fit.predict([F.col(c) for c in FEATURES])
    n, m2, m3, m4 = rows.agg(F.count("*"), *[F.avg(F.pow(e, k)) for k in (2, 3, 4)]).first()
    squared = linear.comoments(rows, [*[F.col(c) for c in FEATURES], e * e])[()]
    out = {}
    for i, c in enumerate(FEATURES):
        r2 = explained(moments, [j for j in range(3) if j != i] + [i])
        out[f"vif_{c}"] = 1 / (1 - r2) if r2 is not None and r2 < 1 else None
    skewness, kurtosis = (m3 / m2 ** 1.5, m4 / m2 ** 2 - 3) if m2 else (None, None)
    spread, line, curve = explained(squared, [0, 1, 2, 3]), explained(moments, plain), \
        explained(moments, list(range(last + 1)))
    out |= {"skewness": skewness, "excess_kurtosis": kurtosis,
            "jarque_bera": n / 6 * (skewness ** 2 + kurtosis ** 2 / 4) if m2 else None,
            "breusch_pagan": n * spread if spread is not None else None,
            "curvature": max(curve - line, 0.0) if line is not None else None}
    return spark.createDataFrame([(k, _opt(v)) for k, v in out.items()], "measure string, value double")


def comparison(spark: SparkSession, data_dir: str) -> ModelComparison:
    return ModelComparison(study_log(spark, data_dir), FEATURES, TARGET, seed=42)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight regressors on one shared split and folds: hold-out metrics and CV R2, rounded."""
    comp = comparison(spark, data_dir)
    rows = comp.table()
    comp.release()
    return spark.createDataFrame([tuple(r.values()) for r in rows], COMPARISON_SCHEMA)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison row with the highest rounded hold-out R2 (first listed on ties).

    The choice uses hold-out scores only, so cross-validation runs for the winner alone.
    """
    comp = comparison(spark, data_dir)
    chosen = best_row(comp.table(MODELS, cv_names=[]))
    row = chosen | comp.cross_validate([chosen["model"]])[chosen["model"]]
    comp.release()
    return spark.createDataFrame([tuple(row.values())], COMPARISON_SCHEMA)


def best_model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and residual of the chosen model for every held-out row."""
    comp = comparison(spark, data_dir)
    chosen = best_row(comp.table(MODELS, cv_names=[]))
    predicted = comp.predictors[chosen["model"]].predict(comp.test_rows())
    out = stored(predicted.select(*FEATURES, TARGET, "predicted",
                                  (F.col(TARGET) - F.col("predicted")).alias("residual")))
    comp.release()
    return out


def regression_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit on the shared training rows and its hold-out MAE."""
    comp = comparison(spark, data_dir)
    row = comp.table(["Linear Regression"], cv_names=[])[0]
    out = [(comp.n_test(), row["mae"])]
    comp.release()
    return spark.createDataFrame(out, "n_test bigint, mae double")


def _holdout_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    comp = comparison(spark, data_dir)
    pred = comp.holdout_predictors([name])[name]
    out = stored(pred.predict(comp.test_rows()).select(*FEATURES, TARGET, "predicted"))
    comp.release()
    return out


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout_predictions(spark, data_dir, "Decision Tree")


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout_predictions(spark, data_dir, "Random Forest")


def gradient_boosting_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout_predictions(spark, data_dir, "Gradient Boosting")


def ols_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares R2 over five shuffled folds and over two repeats of them."""
    comp = comparison(spark, data_dir)
    scores = comp.linear_cv("Linear Regression")
    comp.release()
    out = []
    for scheme, values in scores.items():
        vals = [v for v in values if v is not None]
        out.append((scheme if scheme == "kfold" else "repeated_kfold", len(values),
                    float(sum(vals) / len(vals)), float(min(vals)), float(max(vals))))
    return spark.createDataFrame(out, "scheme string, folds int, mean_r2 double, min_r2 double, max_r2 double")


def forest_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean train and validation R2 of a 100-tree forest at five sizes over contiguous folds."""
    positioned = with_table_position(study_log(spark, data_dir), "_pos")
    return learning_curve(positioned, "_pos", FEATURES, TARGET)


# Reference SQL (DuckDB, tables as views by name) for the jobs above -----------------------------

FEATURE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
       CASE WHEN STDDEV_POP(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0
             AND STDDEV_POP(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0
            THEN {"1.0" if a == b else f"CORR({a}, {b})"} END AS r
FROM (SELECT DISTINCT * FROM study_log)""" for a in FEATURES for b in FEATURES)

POLYNOMIAL_FEATURE_TABLE_SQL = """
SELECT 1.0 AS c, h, a, s, h * h AS h2, h * a AS ha, h * s AS hs, a * a AS a2, a * s AS as_, s * s AS s2, exam_score
FROM (SELECT CAST(study_hours AS DOUBLE) AS h, CAST(attendance AS DOUBLE) AS a,
             CAST(assignment_score AS DOUBLE) AS s, exam_score FROM study_log)
"""
