"""Reload only the windows whose source data has changed since they were stored.

Otherwise, late-arriving and corrected rows require a forced reload that rewrites the whole range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, broadcast, col, count

from windrow.datasets import EventDataset
from windrow.functions.values import empty_as_null, fingerprint
from windrow.functions.windows import WINDOW_BOUNDS, DateRange
from windrow.loads.by_day import keep_last_by_day
from windrow.loads.events import reload_windows
from windrow.operators.dedup import keep_last
from windrow.operators.intervals import explode_days
from windrow.plans.manifest import LOADED, SPLIT, has_status
from windrow.plans.volumes import filter_dated_events
from windrow.session import materialize
from windrow.sources.table_source import TableSource
from windrow.storage.store import Store


def refresh(store: Store, source_df: DataFrame, dataset: EventDataset) -> DataFrame:
    """Reload stale windows and return the :func:`find_stale_windows` result from before the reload."""
    stale_windows = materialize(
        find_stale_windows(store, source_df, dataset), "stale-windows"
    )
    # Safe to collect: windows are distinct and at most a month long, so the date range limits them.
    windows = [
        DateRange(*bounds) for bounds in stale_windows.select(*WINDOW_BOUNDS).collect()
    ]
    reload_windows(store, TableSource(source_df), dataset, windows)
    return stale_windows


def find_stale_windows(
    store: Store, source_df: DataFrame, dataset: EventDataset
) -> DataFrame:
    """Return the windows that differ from ``source_df``, with stored and source row counts.

    Inserts, updates and deletes all count as changes; duplicates with identical fields do not. Each
    side is aggregated to a count and a checksum, so stored rows are never shuffled or joined.
    """
    if dataset.date_column not in dataset.key or not set(dataset.key) <= set(
        dataset.fields
    ):
        raise ValueError(
            f"{dataset.name}: comparing by day needs a whole key that holds the date"
        )
    aggregates = [
        count("*").alias("rows"),
        _checksum(dataset, store.file_format).alias("checksum"),
    ]

    dated_events = filter_dated_events(source_df, dataset).select(
        "day", *dataset.stored_columns
    )
    deduplicated = keep_last_by_day(dated_events, dataset, dataset.key, dataset.order)
    daily_stats = deduplicated.groupBy("day").agg(*aggregates)
    source_stats = (
        explode_days(_current_windows(store, dataset), *WINDOW_BOUNDS)
        .join(broadcast(daily_stats), "day", "left")
        .groupBy(*WINDOW_BOUNDS)
        .agg(
            F.sum("rows").alias("source_rows"),
            bit_xor("checksum").alias("source_checksum"),
        )
    )
    stored_stats = store.raw_windows(dataset).groupBy(*WINDOW_BOUNDS).agg(*aggregates)
    is_stale = array("rows", "checksum") != array("source_rows", "source_checksum")
    return (
        source_stats.join(stored_stats, list(WINDOW_BOUNDS), "left")
        .filter(is_stale)
        .select(*WINDOW_BOUNDS, col("rows").alias("stored_rows"), "source_rows")
        .fillna(0)
    )


def _current_windows(store: Store, dataset: EventDataset) -> DataFrame:
    """Return the loaded windows that no later run has split into daily windows."""
    entries = store.entries(dataset).filter(has_status(LOADED, SPLIT))
    return (
        keep_last(entries, WINDOW_BOUNDS, ["run_seq"])
        .filter(has_status(LOADED))
        .select(*WINDOW_BOUNDS)
    )


def _checksum(dataset: EventDataset, file_format: str) -> Column:
    """Build an order-independent 64-bit checksum aggregate of the fields as read from storage."""

    def normalize_column(name: str) -> Column:
        is_csv_string = file_format == "csv" and dataset.type_of(name) == "string"
        return empty_as_null(name) if is_csv_string else col(name)

    return bit_xor(fingerprint(*map(normalize_column, dataset.fields)))
