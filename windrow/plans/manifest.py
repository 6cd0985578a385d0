"""Derive stored windows, high-water marks and run totals from a load manifest.

The manifest has one entry per run and window. An entry's status is ``loaded`` (stored, possibly
empty), ``skipped`` (already stored), ``split`` (replaced by daily windows with their own entries)
or ``failed``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from windrow.functions.dates import utc_timestamp_lit
from windrow.functions.values import sum_where
from windrow.functions.windows import WINDOW_BOUNDS

LOADED = "loaded"
SKIPPED = "skipped"
SPLIT = "split"
FAILED = "failed"

# Windows, runs and the high-water mark are tracked per store and dataset.
TARGET_KEY = ("store_id", "dataset")
RUN_KEY = (*TARGET_KEY, "run_seq")

MANIFEST_SCHEMA = (
    "entry_id bigint, store_id bigint, dataset string, run_seq bigint, run_at timestamp_ntz, "
    "window_start date, window_end date, status string, rows_fetched bigint, rows_written bigint"
)
CALL_LOG_SCHEMA = (
    "call_id bigint, entry_id bigint, store_id bigint, attempt int, started_at timestamp_ntz, "
    "latency_ms bigint, error string"
)


def has_status(*statuses: str) -> Column:
    """Return true for entries whose status exactly matches one of ``statuses``."""
    return col("status").isin(*statuses)


def to_manifest_entries(windows: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert windows to manifest entries with the current timestamp, keeping ``extra_columns``."""
    return windows.select(
        _entry_id(),
        *RUN_KEY,
        utc_timestamp_lit().alias("run_at"),
        *WINDOW_BOUNDS,
        "status",
        "rows_fetched",
        when(has_status(LOADED), zeroifnull("rows_written")).alias("rows_written"),
        *extra_columns,
    )


def to_call_log_rows(calls: DataFrame) -> DataFrame:
    """Convert call attempts to log rows that reference their run and window's manifest entry."""
    return calls.select(
        xxhash64(*RUN_KEY, *WINDOW_BOUNDS, "attempt", "started_at").alias("call_id"),
        _entry_id(),
        *("store_id", "attempt", "started_at", "latency_ms", "error"),
    )


def get_stored_windows(manifest: DataFrame) -> DataFrame:
    """Return every window ever loaded, with the ``run_seq`` of its latest load."""
    loaded = manifest.filter(has_status(LOADED))
    return loaded.groupBy(*TARGET_KEY, *WINDOW_BOUNDS).agg(
        F.max("run_seq").alias("run_seq")
    )


def summarize_runs(manifest: DataFrame, run: Sequence[str] = RUN_KEY) -> DataFrame:
    """Aggregate totals per run. Split windows count by day; an empty window counts as a file."""
    is_loaded = has_status(LOADED)
    return manifest.groupBy(*run).agg(
        count_if(has_status(LOADED, SKIPPED)).alias("window_count"),
        count_if(is_loaded).alias("file_count"),
        count_if(has_status(SPLIT)).alias("split_count"),
        count_if(has_status(FAILED)).alias("failed_count"),
        sum_where(is_loaded, "rows_written").alias("row_count"),
        sum_where(is_loaded, col("rows_fetched") - col("rows_written")).alias(
            "repeats_removed"
        ),
    )


def compute_high_water_marks(manifest: DataFrame) -> DataFrame:
    """Compute the resume state of each store and dataset that has a committed window.

    A loaded or split window is committed unless a failed window in the same run ends on or before
    its end date. The high-water mark, ``last_end_date``, is the last committed end date of the
    latest run that has one. Reloading an old range therefore moves it back, while ``furthest_end``
    is the maximum across all runs. The counters are that run's running totals at the mark.
    """
    # Aggregate to one row per run and day, so the running totals scale with days, not entries.
    daily_totals = manifest.groupBy(*RUN_KEY, "window_end").agg(
        bool_or(has_status(LOADED, SPLIT)).alias("moves_mark"),
        count_if(has_status(FAILED)).alias("failures"),
        count_if(has_status(LOADED, SKIPPED)).alias("window_count"),
        sum_where(has_status(LOADED), "rows_written").alias("row_count"),
    )
    running_window = Window.partitionBy(*RUN_KEY).orderBy("window_end")
    counters = ("window_count", "row_count")
    running_totals = daily_totals.withColumns(
        {name: F.sum(name).over(running_window) for name in ("failures", *counters)}
    )
    committed = running_totals.filter(col("moves_mark") & (col("failures") == 0))
    high_water_marks = committed.groupBy(*TARGET_KEY).agg(
        F.max(struct("run_seq", "window_end", *counters)).alias("mark"),
        F.max("window_end").alias("furthest_end"),
    )
    return high_water_marks.select(
        *TARGET_KEY,
        "mark.run_seq",
        col("mark.window_end").alias("last_end_date"),
        "furthest_end",
        *[f"mark.{name}" for name in counters],
    )


def _entry_id() -> Column:
    return xxhash64(*RUN_KEY, *WINDOW_BOUNDS).alias("entry_id")
