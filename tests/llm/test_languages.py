import random

from pyspark.sql import functions as F

from tabprep.llm import language_id

WORDS = {"en": "the and of to in that was for with this from have not are they which you were",
         "de": "der die und das nicht von mit ein sich auf für ist wird werden über können",
         "el": "και το της την του που με για από είναι στο δεν τα στην θα"}


def made_text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def longest_match_phrases(text, reference):
    phrases, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size] in reference and text[at:at + size + 1] in reference:
            size += 1
        phrases, at = phrases + 1, at + size
    return phrases


def test_phrases_equal_a_direct_search():
    rng = random.Random(1)
    references = {lang: made_text(rng, lang, 200).encode() for lang in WORDS}
    parser = language_id.CrossParser(references)
    texts = [b"", b"?", b"the andxx of", *(made_text(rng, lang, 30).encode()[:250] for lang in WORDS)]
    costs = parser.costs(texts)
    for i, text in enumerate(texts):
        for k, lang in enumerate(parser.languages):
            found = round(costs[i, k] * max(len(text), 1) / parser.weights[k])
            assert found == longest_match_phrases(text, references[lang])


def test_held_out_documents_and_odd_texts(spark):
    rng = random.Random(2)
    rows = [(i, made_text(rng, lang, rng.choice([6, 50, 900])), lang, "x")
            for i, lang in enumerate(rng.choice(list(WORDS)) for _ in range(600))]
    odd = [(9001, None, "en", "x"), (9002, "", None, "x"), (9003, "12 !?", "de", "x"), (None, "the and of", None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    references = language_id.learn_references(docs.where(~language_id.held_out(3, 1)))
    out = {r.doc_id: r for r in language_id.identify_languages(docs, references).collect()}
    assert len(out) == 604 and sum(out[i].lang_pred == lang for i, _, lang, _ in rows) >= 595
    assert {out[i].lang_pred for i in (9001, 9002, 9003)} == {"und"} and out[None].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in out.values())
    left = language_id.keep_known_languages(spark, docs, "")
    assert left.columns == docs.columns and left.count() == 601
    unlabelled = docs.withColumn("lang", F.when(F.col("doc_id") % 5 > 0, F.col("lang")))
    named = {r.doc_id: r.lang for r in language_id.keep_known_languages(spark, unlabelled, "").collect()}
    assert sum(named[i] == lang for i, _, lang, _ in rows) >= 590 and named[None] == "en"
    none = language_id.identify_languages(docs, {}).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in none] == ["und"]
    assert language_id.identify_languages(docs.limit(0), references).count() == 0


def test_texts_are_kept_where_no_language_is_labelled(spark):
    rows = [(1, "the and of", None), (2, "και το", None), (3, "12 !?", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = language_id.keep_known_languages(spark, docs, "")
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 2]
