"""Byte-pair encoding that encodes passages shared by documents once, and decoding.

Texts are cut where a hash over the last eight bytes says so.  The same passage is therefore cut
in the same places wherever it stands, and its chunks are found in a cache.  Chunks are encoded
as if they were texts of their own, so tokens beside a cut can be wrong.  Each join is repaired:
the text around the cut is encoded again, out to the nearest places on both sides where both
encodings must have a token edge; the repair grows until both sides agree there.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tabprep.llm.tables import byte_slices, table

VOCABULARY = "byte_bpe_50k.json"
# The published split pattern of byte-level BPE vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# No word of that pattern has white space after another character: a token must end here.
EDGE = re.compile(rb"(?<=[!-~])[ \n]")
LAST_EDGE = re.compile(rb".*(?<=[!-~])([ \n])", re.DOTALL)
# White space as the split pattern sees it, in runs too long for a pattern that looks ahead.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
CHUNK_BYTES = 2048
CACHE_BYTES = 32 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable bytes are
    themselves, the others follow from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def encode_plain(engine, text: str) -> list[int]:
    """Token ids of ``text`` by a tiktoken encoding, special tokens' strings being ordinary text.

    A run of white space is one word of the split pattern, but for its last character if text follows.
    """
    out, at = [], 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
        end = run.end() - (run.end() < len(text))
        out += engine.encode_ordinary(text[at:run.start()])
        out += engine._encode_single_piece(text[run.start():end])
        at = end
    return out + engine.encode_ordinary(text[at:])


class Codec:
    """Encodes and decodes with the byte-level BPE vocabulary in a tokenizers JSON file."""

    def __init__(self, path: str, chunk_bytes: int = CHUNK_BYTES, cache_bytes: int = CACHE_BYTES):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or \
                (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError(f"{path} holds no plain byte-level BPE vocabulary")
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(re.search(r"\s", s) for s in special):
            raise ValueError(f"{path} has special tokens with white space; joins can't be repaired")
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        self.engine = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks,
                                        special_tokens=special)
        self.special = special
        self.between_special = re.compile("|".join(f"({re.escape(s)})" for s in special) or "(?!)")
        self.sizes = [0] * self.engine.n_vocab
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.sizes[i] = len(token)
        self.mask = np.uint64(max(1, chunk_bytes) - 1)
        self.cache_bytes, self.cached, self.cache = cache_bytes, 0, {}
        self.encoded_bytes = 0

    def _encode(self, data: bytes) -> list[int]:
        self.encoded_bytes += len(data)
        text = data.decode("utf-8")
        if len(text) < 10_000:
            return self.engine.encode(text, allowed_special="all")
        parts = filter(None, self.between_special.split(text))
        return [i for part in parts for i in
                ([self.special[part]] if part in self.special else encode_plain(self.engine, part))]

    def cuts(self, data: bytes) -> list[int]:
        """Where ``data`` is cut: after eight bytes whose hash ends in zeros, between characters."""
        if len(data) < 9:
            return []
        windows = np.ndarray(len(data) - 8, np.dtype("<u8"), data, strides=(1,))
        places = np.flatnonzero(((windows * MULTIPLIER) >> np.uint64(40)) & self.mask == 0) + 8
        return [int(p) for p in places if data[p] & 0xC0 != 0x80]

    def _chunk(self, data: bytes):
        """Tokens of a chunk, with its first and last token edge (byte and token) or None."""
        found = self.cache.get(data)
        if found is None:
            ids, edges = self._encode(data), None
            first = EDGE.search(data)
            if first:
                last = LAST_EDGE.match(data).start(1)
                i, at = 0, 0
                while at < first.start():
                    at, i = at + self.sizes[ids[i]], i + 1
                j, end = len(ids), len(data)
                while end > last:
                    j, end = j - 1, end - self.sizes[ids[j - 1]]
                if (at, end) == (first.start(), last):
                    edges = (at, i), (end, j)
            found = (array("i", ids), edges)
            if self.cached > self.cache_bytes:
                self.cache, self.cached = {}, 0
            self.cache[data] = found
            self.cached += len(data) + 4 * len(ids) + 500
        return found

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        data = text.encode("utf-8")
        cuts = self.cuts(data)
        if not cuts:
            return self._chunk(data)[0].tolist() if data else []
        out: list[int] = []
        done = 0  # bytes whose tokens are certain
        for start, end in zip([0, *cuts], [*cuts, len(data)], strict=True):
            ids, edges = self._chunk(data[start:end])
            if edges is None:
                continue  # nowhere to agree: the next repair covers this chunk
            (first, i), (last, j) = edges
            if start == 0:
                out += ids[:j]
            else:
                out += self._encode(data[done:start + first])
                out += ids[i:j]
            done = start + last
        return out + self._encode(data[done:])

    def decode(self, ids: list[int]) -> str:
        return self.engine.decode_bytes(ids).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec, and so one cache of chunks, per Python worker."""
    return Codec(path)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with token_ids (array of int) and decoded (string) for every whole text.

    ``vocabulary`` is a tokenizers JSON file that every executor has.  Null counts as empty and
    has no tokens.  Other columns stay as they are; token_ids and decoded replace columns of
    these names.  Repeated rows are encoded each.
    """
    kept = docs.drop("token_ids", "decoded")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for part in byte_slices(batches, "text", 1 << 20):
            ids = [own.encode(t or "") for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(ids, pa.list_(pa.int32())),
                 pa.array([own.decode(x) for x in ids], pa.string())],
                [*part.schema.names, "token_ids", "decoded"])

    schema = StructType([*kept.schema.fields, StructField("token_ids", ArrayType(IntegerType())),
                         StructField("decoded", StringType())])
    return kept.mapInArrow(run, schema)


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with token_ids and their number, checked to decode to the text again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    out = encode_and_decode(docs, path).withColumn("n_tokens", F.size("token_ids").cast("long"))
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return out.withColumn("round_trip", exact).drop("decoded")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digests of tokens and decoded text over the whole ``documents`` table."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    out = encode_and_decode(docs, path)
    return out.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
