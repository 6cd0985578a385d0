"""Preconfigured streaming jobs over the tables in a data directory.

Each job processes the files added to its source table since the last run with the same
``output_dir`` and returns its result table. ``output_dir`` defaults to a new scratch directory, in
which case all files are processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windrow.datasets import HISTORY_RANGE, OFFICERS, SECURITIES, UNLOCKS
from windrow.session import new_scratch_path
from windrow.sources.tables import read_table, stream_table
from windrow.streaming import curated, monitors


def stream_consolidate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert share unlocks into the curated table, including late-arriving rows."""
    unlocks = stream_table(spark, data_dir, UNLOCKS.name)
    stream = curated.consolidate_events(
        unlocks, UNLOCKS, _resolve_output_dir(spark, output_dir)
    )
    return stream.finish().select(*UNLOCKS.stored_columns)


def stream_raw_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each folder's curated officer announcements as its CSV files land."""
    files = stream_table(spark, data_dir, "folder_files")
    return curated.ingest_raw_files(
        files, OFFICERS, _resolve_output_dir(spark, output_dir)
    ).finish()


def stream_security_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest record for each security, retaining those missing from later snapshots."""
    snapshots = stream_table(spark, data_dir, SECURITIES.name)
    stream = curated.track_dimension(
        snapshots, SECURITIES, _resolve_output_dir(spark, output_dir)
    )
    securities = curated.with_latest_pull_flag(stream.finish())
    return securities.select(
        *SECURITIES.fields, "first_seen", "last_seen", "in_latest_pull"
    )


def stream_window_overflow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count share unlocks per weekly load window and flag the windows that a load would split."""
    unlocks = stream_table(spark, data_dir, UNLOCKS.name)
    stream = monitors.count_weekly_events(
        unlocks, UNLOCKS, HISTORY_RANGE.start, _resolve_output_dir(spark, output_dir)
    )
    return stream.finish()


def stream_load_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the date through which each store's history is loaded without gaps."""
    manifest = stream_table(spark, data_dir, "load_manifest")
    stream = monitors.track_progress(manifest, _resolve_output_dir(spark, output_dir))
    return stream.finish().drop("spans")


def stream_unlock_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per unlock of 5 percent or more, with the security's name and industry."""
    stream = monitors.alert_on_large_unlocks(
        stream_table(spark, data_dir, UNLOCKS.name),
        read_table(spark, data_dir, SECURITIES.name),
        _resolve_output_dir(spark, output_dir),
    )
    return stream.finish().select(*UNLOCKS.key, "name", "industry")


def stream_call_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each store's failure rate and peak latency over five-minute sliding windows."""
    call_log = stream_table(spark, data_dir, "call_log")
    return (
        monitors.monitor_calls(call_log, _resolve_output_dir(spark, output_dir))
        .finish()
        .drop("month")
    )


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "stream")
