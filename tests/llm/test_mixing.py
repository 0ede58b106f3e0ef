from collections import defaultdict

import pytest

from tabprep.llm import mixing


def water_level(sizes, weights=(5, 2, 1), most=3):
    names = sorted((s for s in sizes if s is not None), key=str) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        over = {s for s in names if target[s] > most * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7919 % 60)), ["a", "b", "ü", None, ""][min(i % 11, 4)])
            for i in range(3000)]
    rows += [(9001, None, "a"), (9002, " \t", "a"), (9003, "", "empty"), (None, "x y", "b"), (7, "w " * 50, "tiny")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'x' AS size", "1 AS draw")


def test_targets_and_copies(docs):
    rows = docs.collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += len((r.text or "").split())
    out = mixing.mix_sources(docs).collect()
    assert len(out) == len(rows)
    expected = water_level(sizes)
    source = {r.doc_id: r.source for r in rows if r.doc_id != 7}
    taken = defaultdict(int)
    for r in out:
        if r.doc_id in source:
            name = source[r.doc_id]
            assert r.source_size == sizes[name] and r.target == pytest.approx(expected[name])
            assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size
            taken[name] += r.taken
    for name in ("a", "b", "ü", None, ""):
        assert abs(taken[name] - expected[name]) <= 150


def test_reruns_and_layouts_agree(docs):
    first = sorted(map(str, mixing.mix_sources(docs).collect()))
    assert first == sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect()))


def test_the_mix_repeats_documents(spark, docs):
    mixed = mixing.mixed_documents(spark, docs, "")
    assert mixed.columns == docs.columns
    words = mixed.select(mixing.word_count().alias("words")).selectExpr("sum(words)").first()[0]
    assert words == mixing.mix_sources(docs).selectExpr("sum(taken)").first()[0]
    assert mixing.mix_sources(docs.limit(0)).count() == 0
