import random

import corpus_pipeline
from tabprep.llm.tables import table


def test_stages_in_a_row(spark, tmp_path):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice("the and of to in was for with this from have not".split())
                              + rng.choice("abcdef") for _ in range(n))
    base = [text(80) for _ in range(60)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(base)]
    rows += [(100 + i, base[i].replace(" ", "  "), "en", "s0", 1) for i in range(10)]  # equal texts
    rows += [(200 + i, base[i] + " end", "en", "s1", 1) for i in range(10)]  # similar texts
    rows += [(300, "123 456", None, "s2", 7), (301, None, None, None, None)]  # no language
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    docs = table(spark, str(tmp_path), "documents")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[:3] == [80, 70, 60]
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(out) == counts[3] and {r.doc_id for r in out} <= set(range(60))
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) > 80 for r in out)
