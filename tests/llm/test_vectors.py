import math

import numpy as np

from tabprep.llm import vector_search


def expected(rows, every, nearest):
    own = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    out = set()
    for q in own:
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(own[q], own[i], strict=False)), i) for i in own if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:nearest], 1)}
    return out


def test_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 20))
    rows = [(i, [float(x) for x in (centres[i % 5] + rng.normal(size=20)) / 9]) for i in range(700)]
    rows += [(i, rows[50][1]) for i in range(700, 900)]  # one vector many times: ties go to small numbers
    odd = [(1001, None), (1002, [1.0, None]), (1050, [float("nan")] * 20), (1100, [float("inf")] * 20),
           (None, [1.0] * 20)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 130)
    out = vector_search.nearest_vectors(table.selectExpr("*", "1 AS score")).collect()
    assert len(out) == 18 * 5 and set(map(tuple, out)) == expected(rows, 50, 5)


def test_few_candidates_and_empty_table(spark):
    rows = [(0, [1.0, 0.5]), (1, [2.0]), (2, []), (50, [0.0, -1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert set(map(tuple, vector_search.nearest_vectors(table).collect())) == {
        (0, 1, 1, 131072), (0, 2, 2, 0), (0, 3, 50, -32768), (50, 1, 1, 0), (50, 2, 2, 0), (50, 3, 0, -32768)}
    assert vector_search.nearest_vectors(table.limit(0)).count() == 0


def test_candidates_are_dropped_early():
    rng = np.random.default_rng(2)
    scale = np.exp(-np.arange(64) / 6)[:, None]
    queries, candidates = rng.normal(size=(64, 3)) * scale, rng.normal(size=(64, 5000)) * scale
    query_ids, ids = np.arange(3), np.arange(10, 5010)
    _, best, score = vector_search.best_in_block(queries, query_ids, candidates, ids, 5)
    exact = queries.T @ candidates
    assert np.array_equal(best.reshape(3, 5), ids[np.argsort(-exact, axis=1)[:, :5]])
    assert np.allclose(score.reshape(3, 5), -np.sort(-exact, axis=1)[:, :5])
