import hashlib
import re
from collections import defaultdict

from tabprep.llm import exact_dedup


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {d: (min(ids), len(ids), d == min(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for d in ids}


def test_groups_equal_brute_force_at_every_fan_in(spark):
    texts = ["", None, " ", "a b", "a  b", "a\t\nb", "a b", " a b", "a b ", "é", "x" * 100_000]
    rows = [(i * 37 % 1009, texts[i % len(texts)] if i % 3 else "hot text") for i in range(1009)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' run", "1 digest", "2 kept")
    for parts, fan_in in ((1, 2), (13, 2), (13, 16)):
        out = exact_dedup.exact_duplicates(docs.repartition(parts), fan_in).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in out} == expected(rows)
        assert len(out) == len(rows)


def test_repeated_rows_and_null_numbers_leave_one_row(spark):
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b"), (5, "c"), (6, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("x", "y").repartition(3)
    out = exact_dedup.exact_duplicates(docs).collect()
    assert len(out) == 8 and sum(r.kept for r in out) == 4
    assert {(r.keep_id, r.group_size) for r in out} == {(5, 3), (None, 2), (5, 1), (6, 2)}
    left = exact_dedup.drop_exact_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(5, "a"), (None, "b"), (5, "c"), (6, None)], key=str)
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0
