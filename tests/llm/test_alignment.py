import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pytest

from tabprep.llm import token_alignment
from tabprep.llm.bpe import VOCABULARY, _byte_letters
from tabprep.llm.token_counts import MODEL

ODD = [None, "", " ", "a", "  two  spaces ", "<|endoftext|> and <s> stay text", "naïve 漢字 𝒳 🙂🙂", "x\n\n\ty", "1234567 0.5",
       "unaffordable internationalisation " * 40, "▁ marks ▁", "\x00\x01", "same words", "same words"]


def brute_force(texts, folder):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(os.path.join(folder, VOCABULARY)), SentencePieceProcessor(model_file=os.path.join(folder, MODEL))
    first.encode_special_tokens = True
    letters, rows, documents = _byte_letters(), [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [second.id_to_piece(i)]]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {f" {text}".encode()}:
            rows.append(None)
            continue
        ends = [set(accumulate(map(len, side))) for side in (a_bytes, b_bytes)]
        edges = sorted(ends[0] & ends[1])
        groups = {end: ([], []) for end in edges}
        for k, (ids, side) in enumerate(((a, a_bytes), (b, b_bytes))):
            at = 0
            for i, token in zip(ids, side, strict=True):
                at += len(token)
                groups[edges[bisect_left(edges, at)]][k].append(i)
        links = [(x, y) for left, right in groups.values() for x in left for y in right]
        documents.update(set(links))
        named = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups.values())
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(named.encode()).hexdigest()))
    best = {}
    for (x, _), n in documents.items():
        best[x] = max(best.get(x, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (*r[:3], len(r[3]), sum(documents[p] == best[p[0]] for p in r[3]), sum(documents[p] for p in r[3]), r[4]) for r in rows]


@pytest.mark.parametrize("broadcast", [0, 10_000])
def test_equals_brute_force(spark, monkeypatch, broadcast):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast)
    monkeypatch.setattr(token_alignment, "ALIGNED_CHARS", 3_000)
    rng = random.Random(4)
    words = ["token", "it's", "über", "中文", "\n", "  ", "end.", "ab12", "Xylophones", "—", "straße"]
    texts = ODD + [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 400))) for _ in range(20)]
    texts.append(" ".join(rng.choice(words) for _ in range(15_000)))  # cut into pieces
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    folder = os.environ["TOKENIZER_DIR"]
    out = token_alignment.token_alignments(docs, os.path.join(folder, VOCABULARY), os.path.join(folder, MODEL))
    got = [tuple(r)[1:] for r in sorted(out.collect())]
    for text, row, expected in zip(texts, got, brute_force(texts, folder), strict=True):
        assert row == expected, (text or "")[:50]
    assert out.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.token_alignments(docs, os.path.join(folder, VOCABULARY), os.path.join(folder, MODEL)).count() == 0
