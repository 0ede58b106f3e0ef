"""Model comparison on one shared hold-out split and one shared set of folds.

The prepared rows (deduplicated, complete) are split on first use: a hold-out side for scores and
predictions, and for cross-validation five shuffled folds and two repeats of them, kept as columns
of one table.  Linear models are fitted and cross-validated from co-moments, one aggregation per
table.  The tree models of all folds are trained in one pass.  Only boosting on more combinations of
features than a task should hold runs on ``pyspark.ml``: its rounds follow each other, so the fits of several folds are
submitted side by side from a small thread pool (sized to the available memory), and each is scored and
released at once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.operators.evaluate import r2_by, regression_metrics
from tabprep.operators.features import polynomial_terms
from tabprep.operators.forests import NODE_ROWS, Forests, boost_trees, grow_forests
from tabprep.operators.linear import (
    LinearFit, Moments, comoments, fit_elastic_net, fit_ols, fit_ridge, merge_all, r2_from,
)
from tabprep.operators.split import kfold, random_split
from tabprep.operators.trees import assemble, bins_needed, fit_threads, gradient_boosting, training_frame

LINEAR_MODELS = ["Linear Regression", "Polynomial Regression", "Ridge Regression",
                 "Lasso Regression", "Elastic Net"]
TREE, FOREST, BOOSTING = "Decision Tree", "Random Forest", "Gradient Boosting"
MODELS = [*LINEAR_MODELS, TREE, FOREST, BOOSTING]
KFOLD, REPEATED = "kfold", "repeated"


def prepare_rows(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Model rows: the features and target, exact repeats and incomplete rows removed."""
    return df.select(*features, target).dropDuplicates().dropna()


@dataclass
class Predictor:
    """A fitted model that appends ``predicted`` to rows holding the raw features."""

    name: str
    apply: object

    def predict(self, df: DataFrame) -> DataFrame:
        return self.apply(df)


class ModelComparison:
    """Shared splits, fitted models and their scores for one regression table."""

    def __init__(self, df: DataFrame, features: list[str], target: str, seed: int = 42,
                 test_fraction: float = 0.2, folds: int = 5, repeats: int = 2,
                 ridge_alpha: float = 1.0, lasso_alpha: float = 0.1, net_alpha: float = 0.1,
                 net_l1_ratio: float = 0.5, trees: int = 100, boosting_rounds: int = 100):
        self.features, self.target, self.seed = features, target, seed
        self.folds, self.repeats = folds, repeats
        self.params = dict(ridge_alpha=ridge_alpha, lasso_alpha=lasso_alpha, net_alpha=net_alpha,
                           net_l1_ratio=net_l1_ratio, trees=trees, boosting_rounds=boosting_rounds)
        self.source, self.test_fraction = df, test_fraction
        self.content = features + [target]
        self.terms = polynomial_terms(features)[1:]
        self.predictors: dict[str, Predictor] = {}
        self._kept: list[DataFrame] = []

    # -- data -----------------------------------------------------------------------------------
    def _keep(self, df: DataFrame) -> DataFrame:
        self._kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return self._kept[-1]

    def release(self) -> None:
        """Drop the cached rows; whatever is read later is computed again."""
        for df in self._kept:
            df.unpersist()

    @cached_property
    def rows(self) -> DataFrame:
        return self._keep(prepare_rows(self.source, self.features, self.target))

    @cached_property
    def holdout(self) -> DataFrame:
        """The rows with ``split``: test or train."""
        return self._keep(random_split(self.rows, self.test_fraction, self.seed, "split", content=self.content))

    @cached_property
    def folded(self) -> DataFrame:
        """The rows with their fold in the plain shuffle and in each repeat."""
        out = kfold(self.rows, self.folds, self.seed, KFOLD, content=self.content)
        for r in range(self.repeats):
            out = kfold(out, self.folds, F.xxhash64(F.lit(self.seed), F.lit(r)), f"{REPEATED}_{r}",
                        content=self.content)
        return self._keep(out)

    @cached_property
    def shuffles(self) -> list[str]:
        return [KFOLD, *(f"{REPEATED}_{r}" for r in range(self.repeats))]

    @cached_property
    def bins(self) -> int:
        return bins_needed(self.rows, self.features)

    def _moments(self, df: DataFrame, groups: list[str]) -> dict:
        return comoments(df, [*(e for _, e in self.terms), F.col(self.target)], groups)

    @cached_property
    def split_moments(self) -> dict:
        return {split: m for (split,), m in self._moments(self.holdout, ["split"]).items()}

    @cached_property
    def fold_moments(self) -> dict:
        """Moments per shuffle and fold, merged from those of every combination of folds."""
        cells = self._moments(self.folded, self.shuffles)
        return {(shuffle, f): merge_all(m for key, m in cells.items() if key[i] == f)
                for i, shuffle in enumerate(self.shuffles) for f in range(self.folds)}

    def test_rows(self) -> DataFrame:
        return self.holdout.where("split = 'test'").drop("split")

    def train_rows(self) -> DataFrame:
        return self.holdout.where("split = 'train'").drop("split")

    def n_test(self) -> int:
        return self.split_moments["test"].n

    # -- linear models --------------------------------------------------------------------------
    def _sub(self, m: Moments, name: str) -> Moments:
        p = len(self.features)
        idx = list(range(len(self.terms))) if name == "Polynomial Regression" else list(range(p))
        idx = idx + [len(self.terms)]
        return Moments(m.n, m.mean[idx], m.cross[np.ix_(idx, idx)])

    def fit_linear(self, name: str, m: Moments) -> LinearFit:
        sub = self._sub(m, name)
        p = self.params
        if name in ("Linear Regression", "Polynomial Regression"):
            return fit_ols(sub)
        if name == "Ridge Regression":
            return fit_ridge(sub, p["ridge_alpha"])
        if name == "Lasso Regression":
            return fit_elastic_net(sub, p["lasso_alpha"], 1.0)
        if name == "Elastic Net":
            return fit_elastic_net(sub, p["net_alpha"], p["net_l1_ratio"])
        raise ValueError(name)

    def _linear_columns(self, name: str):
        if name == "Polynomial Regression":
            return [e for _, e in self.terms]
        return [F.col(c) for c in self.features]

    def linear_predictor(self, name: str, m: Moments) -> Predictor:
        fit = self.fit_linear(name, m)
        cols = self._linear_columns(name)
        return Predictor(name, lambda df: df.withColumn("predicted", fit.predict(cols)))

    def linear_cv(self, name: str) -> dict:
        scores = {KFOLD: [], REPEATED: []}
        for shuffle in self.shuffles:
            for f in range(self.folds):
                train = merge_all(self.fold_moments[shuffle, g] for g in range(self.folds) if g != f)
                held = self._sub(self.fold_moments[shuffle, f], name)
                r2 = r2_from(self.fit_linear(name, train).sse(held), held.cross[-1, -1], held.n)
                scores[shuffle.split("_")[0]].append(r2)
        return scores

    # -- trees and forests ----------------------------------------------------------------------
    def _forests(self, name: str, rows: DataFrame, models: Column | None = None) -> Forests:
        """The model ``name`` for every number in the array ``models``, trained together."""
        if name == BOOSTING:
            return boost_trees(rows, self.features, self.target, models, self.params["boosting_rounds"])
        trees = self.params["trees"] if name == FOREST else 1
        return grow_forests(rows, self.features, self.target, models, trees, name == FOREST, self.seed)

    def forest_cv(self, name: str) -> dict:
        """{scheme: [fold R2, ...]}: one model per shuffle and fold, all in one pass over the rows."""
        own = F.array(*[F.col(shuffle) + i * self.folds for i, shuffle in enumerate(self.shuffles)])
        every = F.sequence(F.lit(0), F.lit(len(self.shuffles) * self.folds - 1))
        trained = self._forests(name, self.folded, F.array_except(every, own))
        scored = {r["model"]: r["r2"] for r in
                  r2_by(trained.predict(self.folded, own), self.target, "predicted", ["model"]).collect()}
        return {KFOLD: [scored.get(f) for f in range(self.folds)],
                REPEATED: [scored.get(f) for f in range(self.folds, len(self.shuffles) * self.folds)]}

    # -- boosting on many rows ------------------------------------------------------------------
    def _spread(self, name: str) -> bool:
        """Whether one model's rows must stay spread over the cluster while it boosts."""
        return name == BOOSTING and self.rows.select(*self.features).distinct().count() > NODE_ROWS

    def _fit_boosting(self, train: DataFrame, rows: int) -> Predictor:
        model = gradient_boosting(training_frame(train, self.features, rows), self.target, self.bins,
                                  self.params["boosting_rounds"], seed=self.seed)
        return Predictor(BOOSTING, lambda df: model.transform(assemble(df, self.features)).drop("features"))

    def boosting_cv(self) -> dict:
        """{scheme: [fold R2, ...]}.  At most as many models as run side by side are held in memory."""
        jobs = [(shuffle, f) for shuffle in self.shuffles for f in range(self.folds)]
        sizes = {key: m.n for key, m in self.fold_moments.items()}
        rows, _ = self.folded, self.bins

        def run(job):
            shuffle, f = job
            train = rows.where(F.col(shuffle) != f).select(*self.content)
            fitted = self._fit_boosting(train, sum(sizes[shuffle, g] for g in range(self.folds) if g != f))
            held = fitted.predict(rows.where(F.col(shuffle) == f).select(*self.content))
            return r2_by(held.withColumn("_k", F.lit(0)), self.target, "predicted", ["_k"]).first()["r2"]

        with ThreadPoolExecutor(fit_threads(self.source.sparkSession)) as pool:
            scores = list(pool.map(run, jobs))
        return {KFOLD: scores[:self.folds], REPEATED: scores[self.folds:]}

    # -- scores ---------------------------------------------------------------------------------
    def holdout_predictors(self, names: list[str]) -> dict:
        """Models fitted on the training rows; each is fitted once."""
        for n in (n for n in names if n not in self.predictors):
            if n in LINEAR_MODELS:
                self.predictors[n] = self.linear_predictor(n, self.split_moments["train"])
            elif self._spread(n):
                self.predictors[n] = self._fit_boosting(self.train_rows(), self.split_moments["train"].n)
            else:
                forest = self._forests(n, self.train_rows()).keep()
                self.predictors[n] = Predictor(n, lambda df, forest=forest: forest.predict(df).drop("model"))
        return {n: self.predictors[n] for n in names}

    def holdout_metrics(self, predictors: dict) -> dict:
        test = self.test_rows()
        parts = [p.predict(test).select(F.lit(n).alias("model"), F.col(self.target).alias("_y"), "predicted")
                 for n, p in predictors.items()]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        rows = regression_metrics(union, "_y", "predicted", len(self.features), by=["model"]).collect()
        return {r["model"]: r.asDict() for r in rows}

    def cross_validate(self, names: list[str]) -> dict:
        """{model: {"kfold": mean R2, "repeated_cv": mean R2}}, rounded to two places."""
        scores = {n: self.linear_cv(n) if n in LINEAR_MODELS else self.boosting_cv() if self._spread(n)
                  else self.forest_cv(n) for n in names}
        return {n: {"kfold": _round(_mean(scores[n][KFOLD])), "repeated_cv": _round(_mean(scores[n][REPEATED]))}
                for n in names}

    def table(self, names: list[str] | None = None, cv_names: list[str] | None = None) -> list[dict]:
        """Comparison rows rounded to two places; CV only for ``cv_names`` (default: all)."""
        names = names or MODELS
        metrics = self.holdout_metrics(self.holdout_predictors(names))
        cv = self.cross_validate(names if cv_names is None else cv_names)
        none = {"kfold": None, "repeated_cv": None}
        return [{"model_order": MODELS.index(n) + 1, "model": n}
                | {k: _round(metrics[n][k]) for k in ("mae", "mse", "rmse", "r2", "adjusted_r2", "mape")}
                | cv.get(n, none) for n in names]


def best_row(rows: list[dict], metric: str = "r2") -> dict:
    """The row with the highest (rounded) metric; the lowest model_order wins ties."""
    return sorted(rows, key=lambda r: (-(r[metric] if r[metric] is not None else -math.inf),
                                       r["model_order"]))[0]


def _mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def _round(x, places: int = 2):
    return None if x is None else round(float(x), places)
