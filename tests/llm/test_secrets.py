import random
import time

from tabprep.llm import secret_scan

# All credentials in this file are made up for the tests.


def test_fixed_patterns():
    cases = {
        'password = "abcdef1"': [("assign", 0, 19)],
        "TOKEN:abc": [], "Api_Key:'x/y+z=.-_' apikey=123456": [("assign", 0, 18), ("assign", 20, 33)],
        "api_key: token:abcdefg": [],  # the first match takes "token" and fails; nothing is left to match
        "é AKIA" + "B" * 16: [("access", 2, 22)], "AKIA" + "B" * 15: [],
        "x" + "0a" * 12 + "Z": [("hex", 1, 25)], "0a" * 11 + "b": [],
        "\u017fecret=abcdefg": [], "to\u212aen=abcdefg": [], "": [],
    }
    for text, spans in cases.items():
        assert [(k, a, b) for a, b, k in sorted(secret_scan.base_spans(text))] == spans, text


def made_text(rng, context):
    words = [rng.choice("alpha river 2024 stone v1 cloud item 300 bread 12-05-2023 ref".split()) for _ in range(40)]
    words.insert(rng.randrange(40), f"{context}{''.join(rng.choices('0123456789abcdef', k=20))}Q7x")
    return " ".join(words)


def test_the_field_finds_secrets_that_no_pattern_covers(spark):
    rng = random.Random(3)
    rows = [(i, made_text(rng, rng.choice(["password=", "secret: ", "token = "]))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    field = secret_scan.learn_field(docs)
    found = []
    for _ in range(50):
        text = made_text(rng, "credential ")
        at = text.index("credential ") + 11
        found.append((at, at + 23, "tagged") in secret_scan.find_spans(text, field))
    assert sum(found) >= 45
    plain = " ".join(rng.choice("alpha river 2024 v1 300 12-05-2023 ref".split()) for _ in range(500))
    assert secret_scan.find_spans(plain, field) == []


def test_copies_teach_nothing_new(spark):
    rng = random.Random(4)
    texts = [made_text(rng, "password=") for _ in range(30)]
    docs = lambda copies: spark.createDataFrame(
        list(enumerate(t for t in texts for _ in range(copies))), "doc_id long, text string")
    once, often = (secret_scan.learn_field(docs(n), most=20) for n in (1, 50))
    assert once.weights.keys() == often.weights.keys()


def test_long_lists_take_linear_time():
    """Ten megabytes of checksums; what touches a fixed pattern is found like by comparing with all spans."""
    rng = random.Random(6)
    listed = lambda n: "".join(f"{rng.getrandbits(160):040x}\n" for _ in range(n))
    began = time.perf_counter()
    assert len(secret_scan.find_spans(listed(250_000), secret_scan.Field())) == 250_000
    assert time.perf_counter() - began < 60
    text = " ".join(rng.choice(["token=abc123def", "ab12cd34" * 4, "secret: " + "a1" * 13, "x9y8z7"]) for _ in range(300))
    found = secret_scan.base_spans(text)
    covers = secret_scan.Covers(found)
    for start in range(0, len(text), 3):
        end = start + rng.randrange(1, 30)
        assert covers.first(start, end) == next((s for s in found if s[0] < end and start < s[1]), None)


def test_viterbi_equals_trying_all_tags():
    from itertools import product

    import numpy as np

    rng = np.random.default_rng(5)
    field = secret_scan.Field()
    field.moves += rng.normal(size=(3, 3))
    field.weights = {str(k): rng.normal(size=3) * 2 for k in range(8)}
    for _ in range(30):
        chain = [[str(k) for k in rng.integers(0, 8, 2)] for _ in range(rng.integers(1, 6))]
        scores = field._scores(chain)
        def total(tags):
            path = [secret_scan.O, *tags, secret_scan.O]
            return sum(s[t] for s, t in zip(scores, tags)) + sum(field.moves[a, b] for a, b in zip(path, path[1:]))
        assert tuple(field.decode(chain)) == max(product(range(3), repeat=len(chain)), key=total)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "token=abc123x"), (4, "a1 " * 60_000)],
                                 "doc_id long, text string").selectExpr("*", "1 AS secrets")
    field = secret_scan.learn_field(docs.limit(0))
    out = {r.doc_id: r.secrets for r in secret_scan.find_secrets(docs, field).collect()}
    assert out[1] == out[2] == out[4] == [] and [tuple(s) for s in out[None]] == [("assign", 0, 13)]
    assert secret_scan.find_secrets(docs.limit(0), field).count() == 0
