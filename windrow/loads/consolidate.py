"""Merge all raw windows of a dataset into its curated table."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, count, isnull, lit

from windrow.datasets import EventDataset
from windrow.functions.windows import WINDOW_BOUNDS, DateRange
from windrow.loads.by_day import keep_last_by_day
from windrow.loads.commit import is_key_partitioned_by_day
from windrow.operators.dedup import get_available_key, keep_last
from windrow.operators.union import union_by_name
from windrow.plans.volumes import event_date_string
from windrow.storage.history import get_appended_partitions
from windrow.storage.store import Store
from windrow.storage.table import CommitMetadata


def consolidate_rows(raw_rows: DataFrame, dataset: EventDataset) -> DataFrame:
    """Deduplicate rows across all windows, keeping the last row per key.

    Precedence is by window start, then window end, regardless of fetch order. The key consists of
    the key columns present in any window. If none are present, all rows are kept.
    """
    key = get_available_key(dataset.key, raw_rows.columns)
    return (
        keep_last_by_day(raw_rows, dataset, key, [*WINDOW_BOUNDS, *dataset.order])
        if key
        else raw_rows
    )


def consolidate(store: Store, dataset: EventDataset) -> int:
    """Consolidate the raw zone into the curated table, and return the curated row count.

    Equivalent to :func:`consolidate_rows` over all windows, with two optimizations. If the raw zone
    has only gained new days, as after a resumed run, those are consolidated and appended
    incrementally, so a scheduled run's cost scales with the data it loaded. Windows that can't
    contain duplicate keys are copied without a shuffle.

    If the raw zone is missing or empty, the curated table is left unchanged and 0 is returned.
    """
    store.recover(dataset)
    raw_version = store.raw(dataset).version()
    windows = store.raw(dataset).partitions()
    if not windows:
        return 0
    curated = store.curated(dataset)
    prev_metadata = curated.version().notes
    rules = [store.file_format, dataset.date_column, [*dataset.key], [*dataset.order]]
    disjoint_windows = (
        _find_non_overlapping_windows(windows)
        if is_key_partitioned_by_day(raw_version, dataset)
        else set()
    )
    can_append = prev_metadata.get("rules") == rules
    new_windows = (
        _find_appendable_windows(store, dataset, prev_metadata, disjoint_windows)
        if can_append
        else None
    )
    if new_windows == set():
        return prev_metadata["rows"]

    rows = _deduplicate_windows(
        store, dataset, new_windows or windows, disjoint_windows
    )
    observation = Observation()
    metrics = [
        count("*").alias("rows"),
        F.max(_key_event_date(rows, dataset)).alias("last_day"),
    ]
    staged = curated.stage(rows.observe(observation, *metrics))
    totals = [observation.get, prev_metadata] if new_windows else [observation.get]
    row_count = sum(total["rows"] for total in totals)
    if row_count:
        last_day = max(
            filter(None, (total["last_day"] for total in totals)), default=None
        )
        metadata = {
            "rows": row_count,
            "last_day": last_day,
            "rules": rules,
            "raw_version": raw_version.number,
        }
        curated.publish(staged, "append" if new_windows else "replace", metadata)
    return row_count


def _find_non_overlapping_windows(labels: set[str]) -> set[str]:
    """Return the labels of windows that don't overlap any other window."""
    windows = [DateRange.from_label(label) for label in sorted(labels)]
    running_max_by_end = itertools.accumulate(
        windows, lambda *pair: max(pair, key=lambda w: w.end)
    )
    overlapping = {
        window.label
        for earlier, later in zip(running_max_by_end, windows[1:])
        if later.start <= earlier.end
        for window in (earlier, later)
    }
    return labels - overlapping


def _find_appendable_windows(
    store: Store,
    dataset: EventDataset,
    prev_metadata: CommitMetadata,
    disjoint_windows: set[str],
) -> set[str] | None:
    """Return the windows added since the last consolidation, or None if a full rebuild is needed.

    Appending is safe only if none of their keys can already exist in the curated table.
    """
    new_windows = get_appended_partitions(
        store.raw(dataset), prev_metadata["raw_version"]
    )
    if not new_windows or new_windows <= disjoint_windows:
        return new_windows
    rows = store.raw_windows(dataset, new_windows - disjoint_windows)
    is_later = _key_event_date(rows, dataset) > lit(prev_metadata["last_day"])
    return new_windows if rows.filter(~is_later.eqNullSafe(True)).count() == 0 else None


def _deduplicate_windows(
    store: Store, dataset: EventDataset, windows: set[str], disjoint_windows: set[str]
) -> DataFrame:
    parts = []
    if windows_to_dedupe := windows - disjoint_windows:
        parts.append(
            consolidate_rows(store.raw_windows(dataset, windows_to_dedupe), dataset)
        )
    if windows_to_copy := windows & disjoint_windows:
        rows = store.raw_windows(dataset, windows_to_copy)
        if any(
            layout.file_format == "csv"
            for layout in store.raw(dataset).version().layouts
        ):
            # CSV reads empty strings back as null, so keys containing a null may now be duplicates.
            has_null = array_contains(array(*map(isnull, dataset.key)), True)
            parts.append(
                keep_last(
                    rows.filter(has_null), dataset.key, [*WINDOW_BOUNDS, *dataset.order]
                )
            )
            rows = rows.filter(~has_null)
        parts.append(rows)
    return union_by_name(parts)


def _key_event_date(rows: DataFrame, dataset: EventDataset) -> Column:
    """Return the event date if it is part of the key (distinct dates imply distinct keys), or null."""
    is_date_in_key = (
        dataset.date_column in dataset.key and dataset.date_column in rows.columns
    )
    return event_date_string(dataset) if is_date_in_key else lit(None).cast("string")
