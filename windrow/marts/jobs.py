"""Jobs that build data marts from the four source tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from windrow.datasets import (
    COMPANIES,
    HISTORY_RANGE,
    OFFICERS,
    SECURITIES,
    UNLOCKS,
    Dataset,
)
from windrow.marts import officers, securities, unlocks
from windrow.session import new_scratch_path
from windrow.sources.tables import read_table
from windrow.storage.table import Table


def company_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies added, removed or changed in each company profile snapshot."""
    return securities.diff_snapshots(
        *_read_tables(spark, data_dir, COMPANIES), COMPANIES
    )


def securities_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each security's name, industry, status and ``is_hs`` flag."""
    tracked_columns = ("name", "industry", "list_status", "is_hs")
    history = securities.build_scd2_history(
        *_read_tables(spark, data_dir, SECURITIES), SECURITIES, tracked_columns
    )
    return (
        Table(spark, output_dir or new_scratch_path(spark, "history"))
        .write(history)
        .read()
    )


def security_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one current record per security, from both dimensions and both event tables."""
    master = securities.build_master_records(
        *_read_tables(spark, data_dir, SECURITIES, COMPANIES, OFFICERS, UNLOCKS)
    )
    return (
        Table(spark, output_dir or new_scratch_path(spark, "master"))
        .write(master)
        .read()
    )


def unlocks_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich unlocks with point-in-time security details to avoid look-ahead bias in backtests."""
    return unlocks.with_security_details_as_of(
        *_read_tables(spark, data_dir, UNLOCKS, SECURITIES)
    )


def unlock_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up unlock totals by month and industry, by month, and overall."""
    return unlocks.rollup_monthly_totals(
        *_read_tables(spark, data_dir, UNLOCKS, SECURITIES)
    )


def unlock_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each security's shares that unlock within 30 days of each unlock date."""
    return unlocks.compute_thirty_day_pressure(*_read_tables(spark, data_dir, UNLOCKS))


def top_holders(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Rank each security's largest holders of unlocked shares."""
    return unlocks.rank_top_holders(*_read_tables(spark, data_dir, UNLOCKS), count)


def officer_roster(
    spark: SparkSession, data_dir: str, day: date = HISTORY_RANGE.end
) -> DataFrame:
    """List officers and their titles as of ``day``, using only announcements made by that date."""
    return officers.get_roster_as_of(*_read_tables(spark, data_dir, OFFICERS), day)


def officer_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each officer's terms at a company into continuous tenures."""
    return officers.build_tenures(*_read_tables(spark, data_dir, OFFICERS))


def term_ends_near_unlocks(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """List the officers whose term ends within ``days`` days of a share unlock at their company."""
    return officers.find_unlocks_near_term_ends(
        *_read_tables(spark, data_dir, OFFICERS, UNLOCKS), days
    )


def insider_unlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unlocks held by the company's own officers, flagging those in office at the time."""
    return officers.find_officer_unlocks(
        *_read_tables(spark, data_dir, UNLOCKS, OFFICERS)
    )


def interlock_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies that are connected, directly or transitively, by shared officers."""
    return officers.group_linked_companies(*_read_tables(spark, data_dir, OFFICERS))


def _read_tables(
    spark: SparkSession, data_dir: str, *datasets: Dataset
) -> list[DataFrame]:
    return [read_table(spark, data_dir, dataset.name) for dataset in datasets]
