import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tabprep.llm import similarity_join
from tabprep.llm.components import connected_components


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, similarity=0.8):
    """(class_id, n_links) per doc_id, by comparing all pairs."""
    sets = {i: shingles(t) for i, t in rows}
    links, parent = defaultdict(int), {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            common = len(sets[a] & sets[b])
            if common and common >= similarity * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (root(i), links[i]) for i in ids}


def made_rows():
    rng = random.Random(6)
    vocabulary = [a + b for a in "ba de fi go lu".split() for b in "ma ne ri so tu ka".split()]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, rows = words(40), []
    for _ in range(60):
        base = words(rng.choice([3, 8, 60, 200]))
        for _ in range(rng.choice([1, 1, 2, 7])):
            text = list(base)
            for _ in range(rng.randrange(4)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append(" ".join(text))
    rows += [" ".join([*words(60), *passage, *words(60)]) for _ in range(40)]  # they share a passage
    hot = words(150)
    for _ in range(90):  # one large group of near copies
        text = list(hot)
        for _ in range(rng.randrange(5)):
            text[rng.randrange(150)] = rng.choice(vocabulary)
        rows.append(" ".join(text))
    rows += [rows[0].upper()] * 5 + ["", None, " \n", "one", "one two", "One  two"]
    rng.shuffle(rows)
    return [(3 * i + 1, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("bucket", [25, 1000])
def test_equals_brute_force(spark, bucket):
    rows = made_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS node", "1 AS run").repartition(4)
    out = similarity_join.similar_documents(docs, recall=0.999999, bucket=bucket, piece=60).collect()
    expected = brute_force(rows)
    assert len(out) == len(rows)
    wrong = [r for r in out if (r.class_id, r.n_links) != expected[r.doc_id]]
    assert not wrong
    assert all(r.kept == (r.doc_id == r.class_id) for r in out)


def test_long_texts_are_compared_in_more_slices(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "PIECE_SHINGLES", 3000)
    rows = made_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = brute_force(rows)
    out = similarity_join.similar_documents(docs, recall=0.999999).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in out} == expected


@pytest.mark.parametrize(("texts", "shingles"), [(2000, 100), (300, 20_000)])
def test_comparing_takes_little_memory(texts, shingles):
    """Neither many texts nor long ones take much more than their own shingles."""
    rng = np.random.default_rng(5)
    shared = rng.integers(0, 2**63, shingles, np.uint64)
    sets = []
    for i in range(texts):  # every other text keeps 95 % of the shared shingles, the rest half of them
        own, changed = shared.copy(), rng.permutation(shingles)[:shingles // (2 if i % 2 else 20)]
        own[changed] = rng.integers(0, 2**63, len(changed), np.uint64)
        sets.append(np.unique(own).view(np.int64))
    same = lambda value, kind: pa.array([value] * texts, kind)
    rows = pa.table({
        "node": pa.array(range(texts), pa.int64()), "copies": same(1, pa.int64()),
        "buckets": same([7], pa.list_(pa.int64())), "shingles": pa.array(sets, pa.list_(pa.int64())),
        **{name: same(0, pa.int32()) for name in ("run", "slice", "one", "other")}})
    tracemalloc.start()
    try:
        out = similarity_join.compare_bucket(rows, 0.8)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert out["node"].to_pylist() == list(range(0, texts, 2))
    assert set(out["links"].to_pylist()) == {texts // 2 - 1} and set(out["root"].to_pylist()) == {0}
    assert most < 64 << 20


def test_recall_holds_where_paths_are_long():
    """Of pairs at the threshold, those that part within two steps in all runs or later and never meet."""
    for similarity, recall in ((0.8, 0.999), (0.8, 0.9), (0.5, 0.99), (0.9, 0.999999)):
        runs, most = similarity_join.planned_runs(similarity, recall)
        early = (1 - similarity ** 2) ** runs
        late = (1 - similarity ** similarity_join.STEPS) ** runs - early
        assert early + late * (1 - similarity ** similarity_join.STEPS) ** (most - runs) <= 1 - recall


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(50)))
    rows = [(5, text), (5, text), (None, text + " x"), (7, None), (7, None), (8, "other words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted(map(tuple, similarity_join.similar_documents(docs).drop("text_hash").collect()), key=str)
    assert out == sorted([(5, 5, 2, True), (5, 5, 2, False), (None, 5, 2, False), (7, 7, 0, True), (7, 7, 0, True),
                          (8, 8, 0, True)], key=str)
    left = similarity_join.drop_similar_documents(spark, docs, "")
    assert sorted(r.doc_id for r in left.collect()) == [5, 7, 8] and left.columns == docs.columns
    assert similarity_join.similar_documents(docs.limit(0)).count() == 0


def test_components(spark):
    rng = np.random.default_rng(3)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 400, (260, 2))] + [(i, i + 1) for i in range(1000, 1060)]
    edges += [(5000, 5000 + i) for i in range(1, 200)]
    parent = {i: i for e in edges for i in e if e[0] != e[1]}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in edges:
        if a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    out = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert {r.node: r.component for r in out} == {i: root(i) for i in parent} and len(out) == len(parent)
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
