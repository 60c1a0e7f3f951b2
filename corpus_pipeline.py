"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` and fits any model it needs on its input documents.
Every stage except packing returns the retained rows unchanged, preserving extra columns regardless of their names.
All stages accept null ids and texts of any length without truncation, and return empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripdemand.llm.exact_dedup import drop_exact_duplicates
from tripdemand.llm.language import filter_by_language, train_language_model
from tripdemand.llm.near_dedup import drop_near_duplicates
from tripdemand.llm.packing import pack_documents
from tripdemand.llm.quality import filter_by_quality, train_quality_model
from tripdemand.llm.queries import BYTE_TOKENIZER
from tripdemand.llm.storage import materialize
from tripdemand.llm.tokenizing import tokenizer_file
from tripdemand.plans.inputs import table_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are low quality, null or contain no words. Duplicate rows are all kept or all dropped."""
    return filter_by_quality(docs, train_quality_model(docs))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters or have no dominant language.

    Duplicate rows are all kept or all dropped. Documents with a null ``lang`` are classified like any other.
    If no document has a ``lang`` label, there is no training data and all rows are kept.
    """
    model = train_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping one row with the largest id per text. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Null texts and texts without words never match."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, as pieces of 1,024-token sequences. Null text yields only the EOS token."""
    return pack_documents(docs, tokenizer_file(BYTE_TOKENIZER))


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
