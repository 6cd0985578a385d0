"""Predefined data quality jobs over the source tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from windrow.datasets import COMPANIES, PRESETS, SECURITIES, UNLOCKS
from windrow.quality import profile, revisions, shards, spellings, validation
from windrow.session import new_scratch_path
from windrow.sources.tables import union_dataset_reports, read_table


def validate_unlocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split share unlocks into ``clean`` and ``quarantine`` tables and return the rule violations."""
    quarantine = validation.write_validated(
        _read_unlocks(spark, data_dir),
        validation.unlock_validation_rules(),
        output_dir or new_scratch_path(spark, "validated"),
    )
    return quarantine.select("row_seq", "faults")


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four source tables to help choose keys, types and field lists."""
    return union_dataset_reports(
        spark, data_dir, profile.profile_columns, PRESETS.values()
    )


def find_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes in both event tables that have no matching current security."""
    events = union_dataset_reports(spark, data_dir, lambda df, _: df.select("ts_code"))
    code_counts = events.groupBy("dataset", "ts_code").agg(
        count("*").alias("row_count")
    )
    return spellings.find_orphans(
        code_counts, read_table(spark, data_dir, SECURITIES.name)
    )


def find_exchange_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List companies that appear under multiple exchanges in one pull, and the exchange retained."""
    return shards.find_shard_conflicts(
        read_table(spark, data_dir, COMPANIES.name), COMPANIES
    )


def find_holder_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List holder names with multiple spellings, which deduplication by business key misses."""
    return spellings.find_variants(_read_unlocks(spark, data_dir), "holder_name")


def find_unlock_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each revision in which a share unlock was republished with different amounts."""
    return revisions.find_revisions(_read_unlocks(spark, data_dir))


def estimate_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct unlocks and holders after consolidation, without shuffling rows."""
    return profile.estimate_distinct(
        _read_unlocks(spark, data_dir), UNLOCKS, approx_holders="holder_name"
    )


def estimate_publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event publication lag, which determines the lookback for a forced reload."""
    return union_dataset_reports(spark, data_dir, profile.compute_publication_lags)


def find_hot_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List securities with at least 2% of a year's unlock rows, which cause window splits."""
    return profile.find_heavy_hitters(
        _read_unlocks(spark, data_dir), UNLOCKS, "ts_code"
    )


def _read_unlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UNLOCKS.name)
