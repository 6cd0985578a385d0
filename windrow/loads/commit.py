"""Commit a run: write its rows first, then its manifest entries together with the new load state."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit

from windrow.datasets import Dataset, EventDataset
from windrow.functions.windows import WINDOW_BOUNDS, WINDOW_LABEL, DateRange
from windrow.loads.summary import RunSummary
from windrow.plans.manifest import (
    LOADED,
    SKIPPED,
    SPLIT,
    to_call_log_rows,
    to_manifest_entries,
)
from windrow.storage.store import LoadState, Store
from windrow.storage.table import Version

_log = logging.getLogger(__name__)

# Raw table property recording the key that is unique within each window. Any write that can't
# guarantee uniqueness clears it.
_UNIQUE_BY_PROPERTY = "unique_by"


@dataclass(frozen=True)
class WindowOutcome:
    """The result of processing one window in a run."""

    window: DateRange
    status: str
    rows_fetched: int | None = None
    error: str | None = None
    dirty_values: int | None = None


@dataclass(frozen=True)
class RunRows:
    """The rows of a run's loaded windows, with the metadata needed to write them.

    Attributes:
        rows: The window label and the columns to store.
        unique: Whether every row's date falls within its window and keys are unique per window.
        dirty: Values that could not be cast to their column type, with the window label.
        dealt: Whether the rows are already partitioned by window, so the write needs no shuffle.
    """

    rows: DataFrame
    unique: bool = False
    dirty: DataFrame | None = None
    dealt: bool = False


def collect_outcomes(windows: DataFrame) -> list[WindowOutcome]:
    """Collect a run's distinct window outcomes, sorted by end date.

    Collecting to the driver is safe because the count depends on the date range, not data volume.
    """
    detail_cols = windows.drop(*WINDOW_BOUNDS).columns
    outcomes = {
        WindowOutcome(
            DateRange(row.window_start, row.window_end),
            **{n: row[n] for n in detail_cols},
        )
        for row in windows.collect()
    }
    return sorted(
        outcomes, key=lambda outcome: (outcome.window.end, outcome.window.start)
    )


def filter_by_status(
    outcomes: Sequence[WindowOutcome], *statuses: str
) -> list[WindowOutcome]:
    """Return the outcomes that have one of the given statuses."""
    return [outcome for outcome in outcomes if outcome.status in statuses]


def is_key_partitioned_by_day(raw_version: Version, dataset: EventDataset) -> bool:
    """Return whether each key was written only to windows covering its date, and once per window."""
    return dataset.date_column in dataset.key and raw_version.notes.get(
        _UNIQUE_BY_PROPERTY
    ) == _date_and_key_columns(dataset)


def commit_run(
    store: Store,
    dataset: EventDataset,
    outcomes: Sequence[WindowOutcome],
    rows: RunRows,
    *,
    so_far: RunSummary | None = None,
    calls: DataFrame | None = None,
    repair: bool = False,
) -> RunSummary:
    """Overwrite the loaded windows, then update the manifest and watermark. Return the run totals.

    Args:
        outcomes: The window outcomes to commit. Must not include windows after a failed one.
        so_far: Running totals from this run's earlier commits, whose windows all precede these.
        calls: Service call attempts to append to the store's call log.
        repair: Whether the run reloads selected windows. A repair leaves the watermark unchanged
            and clears any window that is now split, so that its stale rows can't take precedence
            over its reloaded first day.
    """
    state = store.state(dataset)
    so_far = so_far or RunSummary(dataset.name, run_seq=state.run_seq + 1)
    state = replace(state, run_seq=so_far.run_seq)
    run_cols = {
        "store_id": lit(store.store_id).cast("bigint"),
        "dataset": lit(dataset.name),
        "run_seq": lit(state.run_seq).cast("bigint"),
    }
    loaded = filter_by_status(outcomes, LOADED)
    fetched = filter_by_status(outcomes, LOADED, SPLIT)
    _warn_if_truncated(dataset, loaded)
    replaced = [outcome.window.label for outcome in (fetched if repair else loaded)]
    row_counts = (
        _replace_windows(store, dataset, replaced, rows, run_cols["run_seq"])
        if replaced
        else {}
    )
    if replaced and rows.dirty is not None:
        has_dirty_values = any(outcome.dirty_values for outcome in loaded)
        quarantine_values(store, dataset, rows.dirty, replaced, has_dirty_values)

    covered = filter_by_status(outcomes, LOADED, SKIPPED)
    row_count = so_far.row_count + sum(row_counts.values())
    if fetched and not repair:
        watermark = max(outcome.window.end for outcome in fetched)
        windows_to_watermark = so_far.window_count + sum(
            outcome.window.end <= watermark for outcome in covered
        )
        state = LoadState(state.run_seq, watermark, windows_to_watermark, row_count)
    entries = to_manifest_entries(
        _outcomes_to_df(store.spark, outcomes, row_counts).withColumns(run_cols)
    )
    store.manifest(dataset).write(entries, "append", state.to_notes())
    if calls is not None:
        store.call_log(dataset).write(
            to_call_log_rows(calls.withColumns(run_cols)), "append"
        )
    return replace(
        so_far,
        window_count=so_far.window_count + len(covered),
        row_count=row_count,
        file_count=so_far.file_count + len(loaded),
        fetch_count=so_far.fetch_count + len(fetched),
        last_end_date=state.last_end_date,
    )


def bootstrap_store(
    store: Store,
    dataset: EventDataset,
    rows: DataFrame,
    entries: DataFrame,
    watermark: date | None,
) -> Store:
    """Initialize a new store with the history of external runs, and return it.

    ``rows`` has the schema of :meth:`Store.raw_windows`, and ``entries`` of :meth:`Store.entries`.
    """
    if store.manifest(dataset).recover().exists():
        raise ValueError(f"{store.root} has loaded {dataset.name} already")
    labelled = rows.withColumn(WINDOW_LABEL, concat_ws("_", *WINDOW_BOUNDS)).drop(
        *WINDOW_BOUNDS
    )
    store.raw(dataset).write(labelled, "replace_partitions")
    state = LoadState(entries.agg(F.max("run_seq")).first()[0] or 0, watermark)
    entries = entries.select(*store.entries(dataset).columns)
    store.manifest(dataset).write(entries, "append", state.to_notes())
    return store


def quarantine_values(
    store: Store,
    dataset: Dataset,
    dirty_df: DataFrame,
    partitions: Sequence[object],
    has_dirty_values: bool,
) -> None:
    """Overwrite the quarantined values of the given raw partitions.

    The quarantine table is not created until there are dirty values to write.
    """
    table = store.dirty_values(dataset)
    if has_dirty_values or table.exists():
        table.publish(table.stage(dirty_df), "replace_partitions", emptied=partitions)


def _date_and_key_columns(dataset: EventDataset) -> list[str]:
    """Return the date column and key columns, as recorded in the ``unique_by`` table property."""
    return [dataset.date_column, *dataset.key]


def _warn_if_truncated(dataset: EventDataset, loaded: Sequence[WindowOutcome]) -> None:
    if dataset.split_threshold is None:
        return
    at_limit = [
        outcome.window.label
        for outcome in loaded
        if outcome.rows_fetched >= dataset.split_threshold
    ]
    if at_limit:
        labels = ", ".join(at_limit)
        _log.warning(
            "%s: %d stored window(s) may be truncated: %s",
            dataset.name,
            len(at_limit),
            labels,
        )


def _replace_windows(
    store: Store,
    dataset: EventDataset,
    labels: Sequence[str],
    batch: RunRows,
    run_seq: Column,
) -> dict[str, int]:
    raw = replace(store.raw(dataset), rebalance=not batch.dealt)
    properties = {_UNIQUE_BY_PROPERTY: _date_and_key_columns(dataset)}
    is_unique = batch.unique and (not raw.exists() or raw.version().notes == properties)
    rows = batch.rows.withColumn("run_seq", run_seq)
    return raw.replace_partitions(rows, labels, properties if is_unique else None)


def _outcomes_to_df(
    spark: SparkSession,
    outcomes: Sequence[WindowOutcome],
    row_counts: Mapping[str, int],
) -> DataFrame:
    columns = {
        "window_start": [outcome.window.start for outcome in outcomes],
        "window_end": [outcome.window.end for outcome in outcomes],
        "status": [outcome.status for outcome in outcomes],
        "rows_fetched": pa.array(
            [outcome.rows_fetched for outcome in outcomes], pa.int64()
        ),
        "rows_written": pa.array(
            [row_counts.get(outcome.window.label) for outcome in outcomes], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)
