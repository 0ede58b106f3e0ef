import os
import random

import pytest

from tabprep.llm import bpe, token_counts

ODD = ["", " ", "\n\n", "don't we'll they've  it's", "a<|endoftext|>b  <|endoftext|> <|endoftext", "x" * 5000,
       "汉字" * 900, "a   b　　c \x1c d", "tail   ", "  head", "é́ 'S 'll 'l l", "\t\r\n x\x00y",
       "▁ a ▁b", "12 345  6,7"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["token", "it's", "we'll", "naïve", "über", "<|endoftext|>", "a1b2", "—", "中文", "\n", "  ", "'", "end."]
    passage = " ".join(rng.choice(words) for _ in range(700))
    made = ["".join(rng.choice(words) + rng.choice(["", " ", "  ", "\n"]) for _ in range(900))
            for _ in range(25)]
    return [*ODD, *made, *(t[:rng.randrange(900)] + passage + t for t in made)]


def test_ids_equal_the_tokenizers_library_and_decode_to_the_text(folder, texts):
    from tokenizers import Tokenizer

    path = os.path.join(folder, bpe.VOCABULARY)
    library = Tokenizer.from_file(path)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    for chunk in (32, 256, 2048):
        codec = bpe.Codec(path, chunk_bytes=chunk)
        for text, ids in zip(texts, expected, strict=True):
            assert codec.encode(text) == ids
            assert codec.decode(ids) == text == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("space", [" ", "\t", "\n", " \n\u3000"])
def test_endless_white_space_equals_the_tokenizers_library(folder, space):
    from tokenizers import Tokenizer

    path = os.path.join(folder, bpe.VOCABULARY)
    run = space * 300_000
    texts = [run, "a" + run, run + "b", f"one two{run}<|endoftext|>{run}three", f"one. {run}\tfour {run}"]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    codec = bpe.Codec(path)
    assert [codec.encode(t) for t in texts] == expected
    assert [codec.decode(ids) for ids in expected] == texts


def test_a_shared_passage_is_encoded_once(folder, texts):
    codec = bpe.Codec(os.path.join(folder, bpe.VOCABULARY), chunk_bytes=256)
    shared = max(texts, key=len)
    codec.encode(shared)
    before = codec.encoded_bytes
    codec.encode("Another start. " + shared)
    assert codec.encoded_bytes - before < 0.35 * len(shared.encode())


def test_encoding_a_table(spark, folder):
    rows = [(1, None, "a"), (2, "", "b"), (None, "it's <|endoftext|>", "c"), (3, "x y", "d"), (3, "x y", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    path = os.path.join(folder, bpe.VOCABULARY)
    out = bpe.encode_and_decode(docs, path).collect()
    assert len(out) == 5 and sorted((r.doc_id or 0, r.decoded) for r in out) == [
        (0, "it's <|endoftext|>"), (1, ""), (2, ""), (3, "x y"), (3, "x y")]
    assert {len(r.token_ids) for r in out if r.doc_id in (1, 2)} == {0}
    assert bpe.encode_and_decode(docs.limit(0), path).count() == 0


def test_piecewise_counts_equal_whole_counts(folder, texts):
    import sentencepiece

    path = os.path.join(folder, token_counts.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for text in texts:
        pieces = token_counts.split_text(text, 50)
        assert sum(map(len, library.encode(pieces))) == len(library.encode(text))
    assert token_counts.count_batch(texts, path) == [len(x) for x in library.encode(texts)]


def test_counting_a_table(spark, folder):
    rows = [(1, None), (2, ""), (None, "é a"), (3, "b " * 3000), (3, "b " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' n_tokens", "1 n_bytes")
    path = os.path.join(folder, token_counts.MODEL)
    out = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit)
           for r in token_counts.token_counts(docs, path, 3000).collect()}
    assert out[1] == out[2] == (0, 0, False) and out[None][0] == 4
    assert out[3][0] == 6000 and out[3][1] > 3000 and out[3][2]
    assert token_counts.token_counts(docs.limit(0), path).count() == 0
