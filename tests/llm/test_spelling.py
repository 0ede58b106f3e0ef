import random
import re
import zlib
from collections import Counter

from tabprep.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts):
    rows = {}
    for w, n in counts.items():
        others = sorted((-m, o) for o, m in counts.items() if near(w, o))
        best = others[0] if others and -others[0][0] >= 5 * n else None
        rows[w] = [best and best[1], n, len(others), best and -best[0]]
    for w in rows:
        root = w
        while rows[root][0]:
            root = rows[root][0]
        rows[w].insert(1, root)
    return sorted((w, *r) for w, r in rows.items())


def test_groups_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    words = {"".join(rng.choice("aabbñÿ") for _ in range(rng.randrange(6, 9))) for _ in range(500)}
    counts = {w: rng.choice([5, 5, 6, 30, 200, 1500]) for w in words} | {"letters": 1000, "leters": 100, "leterss": 10, "öffnung": 7}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    expected = brute_force(counts)
    assert sorted(map(tuple, spelling.spelling_groups(vocabulary).collect()), key=lambda r: r[0]) == expected
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 3)  # full filters know everything: the join alone decides
    assert sorted(map(tuple, spelling.spelling_groups(vocabulary).collect()), key=lambda r: r[0]) == expected


def test_few_edits_pass_the_filters(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9)) for _ in range(4_000)]
    filters = spelling.bloom_filters(spark.createDataFrame([(w,) for w in words], "word string"))
    probes = 4_000 * 9 * 76
    assert sum(1 for _ in spelling.probed_edits(words, 9, filters)) < 0.02 * probes


def test_words_of_texts(spark):
    texts = ["Straßen straßen STRASSEN; naïveté x2abcdefg short", None, "", "ÉCOLES écoles Écoles", "letters " * 30, "a-letters'b"]
    texts += [f"Letters number{'s' * (i % 3)} repeated" for i in range(900)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    expected = Counter()
    for i, t in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            expected[run if h % 199 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    got = {r["word"]: r["n"] for r in spelling.word_counts(docs, least=2).collect()}
    assert got == {w: n for w, n in expected.items() if len(w) >= 6 and n >= 2}
    assert spelling.spelling_groups(spelling.word_counts(docs.limit(0))).count() == 0
