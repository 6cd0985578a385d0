"""Shared DataFrame fixtures for the LLM operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture
def odd_documents(spark: SparkSession) -> DataFrame:
    """Edge cases: nulls, blank and very long texts, duplicate rows and IDs, conflicting columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_documents(spark: SparkSession) -> DataFrame:
    """An empty documents DataFrame."""
    return documents(spark, [])


@pytest.fixture
def sample_documents(spark: SparkSession, sample_dir: str) -> DataFrame:
    """The sample corpus."""
    return spark.read.parquet(f"{sample_dir}/documents.parquet")
