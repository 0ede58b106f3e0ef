"""Token counts: texts go to the tokenizer in batches of equal bytes, only lengths come back."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.tables import byte_slices, table

MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
# Characters after which a long text is cut at the next safe place, and text given to one call.
PIECE_CHARS = 20_000
CALL_BYTES = 1 << 20
# A single space between ASCII letters, digits or marks: no token spans it, and the mark that the
# tokenizer puts before a text stands for exactly this space.
SAFE_SPACE = re.compile(r"(?<=[!-~]) (?=[!-~])")


@lru_cache(maxsize=2)
def _processor(model_path: str):
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for i in range(processor.get_piece_size()):
        if "▁" in processor.id_to_piece(i).lstrip("▁"):
            raise ValueError(f"{model_path} has tokens that span a space; texts can't be split")
    if processor.encode("a", out_type=str) != processor.encode(" a", out_type=str)[-1:]:
        raise ValueError(f"{model_path} doesn't mark the start of a text as a space")
    return processor


def split_text(text: str, size: int = PIECE_CHARS) -> list[str]:
    """``text`` in pieces of about ``size`` characters whose token counts add up to its own."""
    pieces, start = [], 0
    while len(text) - start > size and (space := SAFE_SPACE.search(text, start + size)):
        pieces.append(text[start:space.start()])
        start = space.end()
    return [*pieces, text[start:]]


def count_batch(texts: list[str], model_path: str) -> list[int]:
    """Tokens of each text, with long texts counted piece by piece."""
    owners, pieces = [], []
    for i, text in enumerate(texts):
        own = split_text(text)
        pieces += own
        owners += [i] * len(own)
    counts = [0] * len(texts)
    for owner, ids in zip(owners, _processor(model_path).encode(pieces, num_threads=1), strict=True):
        counts[owner] += len(ids)
    return counts


def token_counts(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row's whole text.

    Counts are those of the sentencepiece model at ``model_path`` (a file that every executor
    has), without begin or end tokens.  Null and empty texts have none.  Repeated rows are counted
    each; other columns are not read.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in byte_slices(batches, "text", CALL_BYTES):
            texts = part.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("n_bytes"),
                 pa.array(count_batch(texts, model_path), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    counted = texts.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the whole ``documents`` table; the folder defaults to TOKENIZER_DIR."""
    root = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(table(spark, folder, "documents"), os.path.join(root, MODEL))
