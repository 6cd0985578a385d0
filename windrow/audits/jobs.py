"""Built-in audit jobs for the ``load_manifest`` and ``call_log`` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.audits import calls, coverage, repairs, thin_windows
from windrow.plans import manifest
from windrow.sources.tables import read_table


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every store's resume state from its manifest entries."""
    return manifest.compute_high_water_marks(_read_manifest(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the window, file and row counts of every past run."""
    return manifest.summarize_runs(_read_manifest(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date gaps in every store's history that need a backfill."""
    return coverage.find_gaps(_read_manifest(spark, data_dir))


def overlapping_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List overlapping stored windows and flag where consolidation would keep stale rows."""
    return coverage.find_overlaps(_read_manifest(spark, data_dir))


def failed_window_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every window that has failed, with the number of days not yet reloaded."""
    return coverage.find_failure_backlog(_read_manifest(spark, data_dir))


def suspect_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored windows with less than a tenth of their store's median rows per day."""
    return thin_windows.find_low_volume_windows(_read_manifest(spark, data_dir))


def repair_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate load requests to backfill every gap and reload every low-volume window."""
    return repairs.plan_repairs(_read_manifest(spark, data_dir))


def retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that needed or exhausted retries, per store and dataset."""
    return calls.audit_retries(
        read_table(spark, data_dir, "call_log"), _read_manifest(spark, data_dir)
    )


def pacing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every store's calls against the rate limit of 200 per minute."""
    return calls.audit_rate_limit(read_table(spark, data_dir, "call_log"))


def _read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_manifest")
