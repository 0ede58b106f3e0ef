"""Filling gaps from the other columns of the row, so that columns stay correlated.

A finished table agrees with itself when every filled value equals the least-squares prediction
of its column from the other finished columns.  Which values a row lacks decides how its gaps
follow from what it has: always by the same linear rule.  So the rows enter the search only through
their co-moments, one small matrix per pattern of gaps.  The table is read once for these
matrices and once to fill; the search itself runs on the matrices.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import nan_as_null
from tabprep.operators.linear import Moments, comoments, fit_ols, merge_all
from tabprep.operators.sizing import broadcast_if_small

MOST_STEPS = 10_000


@dataclass
class FillRule:
    """finished = constant + weights @ present, for rows with one pattern of gaps."""

    constant: np.ndarray
    weights: np.ndarray

    def moments(self, m: Moments) -> Moments:
        """Moments of the finished rows, from those of what the rows have."""
        return Moments(m.n, self.constant + self.weights @ m.mean, self.weights @ m.cross @ self.weights.T)


def _rule(gaps: np.ndarray, constant: np.ndarray, weights: np.ndarray, centre: np.ndarray) -> FillRule:
    """Solve the regressions of all missing columns of a row together.

    Where they leave a direction open, the row stays as near to ``centre`` as they allow.
    """
    k = len(gaps)
    out = FillRule(np.zeros(k), np.diag((~gaps).astype(float)))
    if gaps.any():
        own, given = weights[np.ix_(gaps, gaps)], weights[np.ix_(gaps, ~gaps)]
        solve = np.linalg.pinv(np.eye(gaps.sum()) - own, rcond=1e-12)
        out.constant[gaps] = centre[gaps] + solve @ (constant[gaps] + own @ centre[gaps] - centre[gaps])
        out.weights[np.ix_(gaps, ~gaps)] = solve @ given
    return out


def fill_rules(patterns: dict[tuple, Moments], tolerance: float = 1e-11) -> dict[tuple, FillRule]:
    """The rule for each pattern of gaps (a tuple of booleans) under which the table agrees with itself.

    ``patterns`` holds the moments of the rows' values with 0 for each gap.  Every column has a value in
    some pattern.  Steps end when no mean or deviation moves by more than ``tolerance`` of its
    column's deviation; a search that doesn't settle fails.
    """
    k = len(next(iter(patterns)))
    seen = [merge_all(m for gaps, m in patterns.items() if not gaps[j]) for j in range(k)]
    centre = np.array([m.mean[j] for j, m in enumerate(seen)])
    scale = np.array([np.sqrt(m.cross[j, j] / m.n) or 1.0 for j, m in enumerate(seen)])
    # In units of each column's deviation, so that one tolerance suits all.
    unit = {gaps: Moments(m.n, np.where(gaps, 0.0, (m.mean - centre) / scale), m.cross / np.outer(scale, scale))
            for gaps, m in patterns.items()}
    constant, weights, rules = np.zeros(k), np.zeros((k, k)), {}
    for _ in range(MOST_STEPS):
        last, rules = rules, {gaps: _rule(np.array(gaps), constant, weights, np.zeros(k)) for gaps in unit}
        if last and all(np.abs(r.constant - last[g].constant).max() <= tolerance
                        and np.abs(r.weights - last[g].weights).max() <= tolerance for g, r in rules.items()):
            break
        finished = {gaps: rules[gaps].moments(m) for gaps, m in unit.items()}
        for j in range(k):
            order = [i for i in range(k) if i != j] + [j]
            rows = merge_all(m for gaps, m in finished.items() if not gaps[j])
            fit = fit_ols(Moments(rows.n, rows.mean[order], rows.cross[np.ix_(order, order)]))
            constant[j], weights[j, order[:-1]] = fit.intercept, fit.weights
    else:
        raise RuntimeError(f"the filled values didn't settle within {MOST_STEPS} steps")
    out = {}
    for gaps, rule in rules.items():
        own = rule.weights * np.outer(scale, 1 / scale)
        out[gaps] = FillRule(np.where(gaps, centre + scale * rule.constant - own @ np.where(gaps, 0.0, centre), 0.0), own)
    return out


def impute_jointly(df: DataFrame, columns: list[str], filled: str = "filled") -> DataFrame:
    """``df`` with the gaps of numeric ``columns`` filled from the other columns, and their number.

    The columns become double; values that exist stay.  A filled value equals the least-squares
    prediction (with intercept) of its column from the other finished columns, fitted on the rows
    where the column had a value; it is neither rounded nor cut to a range.  NaN is a gap.  A column
    without any value stays null and predicts nothing.  ``filled`` counts the filled values of a row.
    """
    ready = df.withColumns({c: nan_as_null(df, c).cast("double") for c in columns})
    gaps = [F.col(c).isNull() for c in columns]
    pattern = F.concat(*[F.when(g, "1").otherwise("0") for g in gaps]) if columns else F.lit("")
    keyed = ready.withColumn("_gaps", pattern)
    moments = {key: m for (key,), m in comoments(keyed, [F.coalesce(c, F.lit(0.0)) for c in columns], ["_gaps"]).items()}
    used = [j for j in range(len(columns)) if any(key[j] == "0" for key in moments)]
    if not used:
        return ready.withColumn(filled, F.lit(0))
    named = {key: tuple(key[j] == "1" for j in used) for key in moments}
    merged: dict[tuple, Moments] = {}
    for key, m in moments.items():
        part = Moments(m.n, m.mean[used], m.cross[np.ix_(used, used)])
        merged[named[key]] = merged[named[key]].merge(part) if named[key] in merged else part
    rules = fill_rules(merged)
    table = df.sparkSession.createDataFrame(
        [(key, [[float(c), *map(float, w)] for c, w in zip(rules[g].constant, rules[g].weights, strict=True)])
         for key, g in named.items()], "_gaps string, _rule array<array<double>>")
    present = [F.coalesce(F.col(columns[j]), F.lit(0.0)) for j in used]

    def value(place: int, column: str):
        rule = F.col("_rule")[place]
        predicted = rule[0]
        for i, x in enumerate(present):
            predicted = predicted + rule[i + 1] * x
        return F.coalesce(F.col(column), predicted)

    count = sum((gaps[j].cast("int") for j in used), F.lit(0))
    out = {columns[j]: value(place, columns[j]) for place, j in enumerate(used)}
    return keyed.join(broadcast_if_small(table), "_gaps").withColumns(out | {filled: count}).drop("_gaps", "_rule") \
        .select(*df.columns, filled)
