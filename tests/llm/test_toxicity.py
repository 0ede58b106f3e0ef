import random

import numpy as np

from tabprep.llm import toxicity

# Made-up texts for these tests: harmless words stand for an insult and for groups of people.
COMMON = ["tea", "road", "lamp", "river", "stone", "cloud", "paper", "wheel", "glass", "bread"]


def made(rng, n):
    """Toxic only if the mock insult stands beside a mock group: neither word alone says so."""
    rows = []
    for i in range(n):
        words = [rng.choice(COMMON) + str.join("", rng.choices("abc", k=2)) for _ in range(rng.choice([5, 40]))]
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words += ["grumblo"] * insult + ["zorvians"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    return rows


def test_pairs_of_terms_are_learned(spark):
    rows = made(random.Random(4), 3000)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumnRenamed("toxic", "score")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 2200] + [(None, 1), (3, None)],
                                   "doc_id long, toxic int")
    machine = toxicity.learn_toxicity(docs, labels)
    out = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, machine).collect()}
    right = np.mean([(out[i] >= 0.5) == bool(t) for i, _, t in rows if i >= 2200])
    assert right > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a " * 50_000), (None, "é")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    machine = toxicity.learn_toxicity(docs, labels)
    scores = [r.score for r in toxicity.score_toxicity(docs, machine).collect()]
    assert len(scores) == 4 and all(0 <= s < toxicity.THRESHOLD for s in scores)
    assert toxicity.score_toxicity(docs.limit(0), machine).count() == 0


def test_scores_equal_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    machine = toxicity.Machine(-0.3, rng.normal(size=9), rng.normal(size=(9, 3)))
    texts = [np.array([1, 4, 7]), np.array([2]), np.array([0, 8])]
    raw = [-0.3 + sum(machine.weights[t]) + sum(machine.vectors[a] @ machine.vectors[b] for a in t for b in t if a < b)
           for t in texts]
    scores = machine.score(np.concatenate(texts), np.array([0, 3, 4]))
    assert np.allclose(scores, 1 / (1 + np.exp(-np.array(raw))))
