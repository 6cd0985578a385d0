"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the full output of the previous stage, and the data directory.
All stages but the last preserve their input columns. See each stage's operator for how it handles
nulls, empty values, duplicates and extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from windrow.llm import (
    BpeTokenizer,
    drop_low_quality,
    drop_near_duplicates,
    plan_mix,
    remove_repeats,
    tokenizer_file,
)
from windrow.llm.jobs import MIX_RECIPE, WORD_TOKENIZER
from windrow.llm.runtime import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages, drop documents left empty, and recompute ``n_chars``."""
    deduped_df = remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix recipe, emitting each zero, one or two times."""
    return plan_mix(docs, MIX_RECIPE).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs and the decoded text for each row."""
    return BpeTokenizer(spark, tokenizer_file(WORD_TOKENIZER)).encode(
        docs, decoded=True
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs
