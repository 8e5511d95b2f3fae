"""Turn raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
one before kept. Between stages the documents are written as Parquet, so a lost
executor repeats at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwright.llm.byte_pairs import tokenized
from tillwright.llm.language import identified
from tillwright.llm.mixing import mixed_documents
from tillwright.llm.secret_scan import masked
from tillwright.llm.simhash import deduplicated
from tillwright.llm.storage import stored


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language is unclear."""
    return identified(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return deduplicated(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return masked(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use each source as often as its target weight asks for."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids."""
    return tokenized(docs)


STAGES = [
    ("language ID", language_id),
    ("SimHash near-dedup", near_dedup),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
