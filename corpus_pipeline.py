"""From raw documents to encoded training data: each stage works on all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabprep.llm import bpe, exact_dedup, language_id, mixing, similarity_join
from tabprep.llm.tables import table
from tabprep.session import fresh_path

STAGES = [
    ("recognise the language", language_id.keep_known_languages),
    ("drop equal texts", exact_dedup.drop_exact_duplicates),
    ("drop similar texts", similarity_join.drop_similar_documents),
    ("mix the sources", mixing.mixed_documents),
    ("encode", bpe.tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written before the next stage reads it."""
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
