"""Load an event dataset by window: resume, skip, split, deduplicate, write, advance the watermark.

A run processes its windows in consecutive batches and commits each before starting the next: one
query writes the batch's rows, and another updates the manifest. For a table source, all windows are
planned up front with a single count query. A service source is queried batch by batch.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from windrow.datasets import EventDataset
from windrow.functions.windows import WINDOW_BOUNDS, WINDOW_LABEL, DateRange, must_split
from windrow.loads.commit import (
    WindowOutcome,
    RunRows,
    commit_run,
    collect_outcomes,
    filter_by_status,
)
from windrow.loads.summary import RunSummary
from windrow.operators.dealing import TASK_COLUMN, repartition_by_group_size
from windrow.operators.dedup import deduplicate_responses
from windrow.plans.manifest import FAILED, LOADED, SPLIT, has_status
from windrow.plans.windows import create_labelled_windows, split_into_days, tile
from windrow.sources.base import EventFeed, Source, SourceError
from windrow.storage.store import Store

# About three years of weekly windows. Limits how much work an interrupted run has to redo.
WINDOWS_PER_COMMIT = 160


def load_events(
    store: Store,
    source: Source,
    dataset: EventDataset,
    date_range: DateRange,
    *,
    resume: bool = False,
    force: bool = False,
    windows_per_commit: int = WINDOWS_PER_COMMIT,
) -> RunSummary:
    """Load the windows of ``date_range`` into the store's raw zone.

    The state is saved after the data, so a run interrupted between the two can safely be rerun.

    Args:
        resume: Start the day after the saved watermark, if that is later than the range's start.
        force: Fetch and overwrite windows that are already stored, instead of skipping them.
        windows_per_commit: Number of windows, at the dataset's grain, to process before committing
            the data and watermark.

    Raises:
        SourceError: A window failed on every attempt. Only the windows before it are committed, so
            a resumed run continues from the failed window.
    """
    if windows_per_commit < 1:
        raise ValueError("windows_per_commit must be at least 1")
    store.recover(dataset)
    state = store.state(dataset)
    remaining = date_range.after(state.last_end_date) if resume else date_range
    if remaining is None:
        return RunSummary(dataset.name, last_end_date=state.last_end_date)

    stored = (
        _stored_window_bounds(store, dataset)
        if state.run_seq > 0 and not force
        else None
    )
    windows = [
        DateRange(*row) for row in tile(store.spark, remaining, dataset.grain).collect()
    ]
    upfront_plan = (
        _decide(store, source, dataset, windows, stored) if source.sizes_ahead else None
    )
    summary = None
    for offset in range(0, len(windows), windows_per_commit):
        batch = windows[offset : offset + windows_per_commit]
        feed, outcomes = upfront_plan or _decide(store, source, dataset, batch, stored)
        batch_outcomes = [
            outcome
            for outcome in outcomes
            if batch[0].start <= outcome.window.start <= batch[-1].end
        ]
        summary = _load(store, feed, dataset, batch_outcomes, so_far=summary)
    return summary


def reload_windows(
    store: Store, source: Source, dataset: EventDataset, windows: Sequence[DateRange]
) -> RunSummary:
    """Fetch and overwrite only the given windows, in a single run that doesn't move the watermark.

    Unlike a forced load, this clears any window that now has to be split, so that its stale rows
    can't take precedence over its reloaded first day. Failures are handled as in
    :func:`load_events`.
    """
    store.recover(dataset)
    if not windows:
        return RunSummary(
            dataset.name, last_end_date=store.state(dataset).last_end_date
        )
    feed, outcomes = _decide(store, source, dataset, set(windows))
    return _load(store, feed, dataset, outcomes, repair=True)


def _decide(
    store: Store,
    source: Source,
    dataset: EventDataset,
    windows: Collection[DateRange],
    stored: DataFrame | None = None,
) -> tuple[EventFeed, list[WindowOutcome]]:
    """Return the feed that provides the rows to load, and the outcome of each window."""
    feed = source.feed(dataset, DateRange.around(windows))
    planned = (
        create_labelled_windows(store.spark, windows).select(*WINDOW_BOUNDS).coalesce(1)
    )
    return feed, collect_outcomes(
        _fetch_with_splits(feed, planned, stored, dataset.split_threshold)
    )


def _load(
    store: Store,
    feed: EventFeed,
    dataset: EventDataset,
    outcomes: Sequence[WindowOutcome],
    so_far: RunSummary | None = None,
    repair: bool = False,
) -> RunSummary:
    failure = next(iter(filter_by_status(outcomes, FAILED)), None)
    if failure:
        # Windows are fetched in parallel, but those after a failure must not advance the watermark.
        outcomes = [
            *(
                outcome
                for outcome in outcomes
                if outcome.window.end < failure.window.end
            ),
            failure,
        ]

    rows = _deduplicate_per_window(feed, dataset, filter_by_status(outcomes, LOADED))
    commit_kwargs = {"so_far": so_far, "calls": feed.calls(), "repair": repair}
    summary = commit_run(store, dataset, outcomes, rows, **commit_kwargs)
    if failure:
        error_context = (
            f"{dataset.name}, {failure.window.start} to {failure.window.end}"
        )
        raise SourceError(f"{error_context}: {failure.error}")
    return summary


def _stored_window_bounds(store: Store, dataset: EventDataset) -> DataFrame:
    return (
        store.entries(dataset)
        .filter(has_status(LOADED))
        .select(*WINDOW_BOUNDS)
        .distinct()
    )


def _fetch_with_splits(
    feed: EventFeed, planned: DataFrame, stored: DataFrame | None, threshold: int | None
) -> DataFrame:
    """Request the planned windows, then re-request by day any that reach the split threshold."""
    windows = feed.request(planned, stored)
    if threshold is None:
        return windows
    needs_split = must_split("rows_fetched", threshold)
    daily_windows = feed.request(split_into_days(windows.filter(needs_split)), stored)
    status = when(needs_split, SPLIT).otherwise(col("status"))
    return windows.withColumn("status", status).unionByName(daily_windows)


def _deduplicate_per_window(
    feed: EventFeed, dataset: EventDataset, loaded: Sequence[WindowOutcome]
) -> RunRows:
    """Keep the last row per key in each window, reusing the shuffle that partitions the output."""
    windows = [outcome.window for outcome in loaded]
    rows, partition_cols = feed.rows(windows), [WINDOW_LABEL]
    if key := [name for name in dataset.key if name in rows.columns]:
        row_counts = {outcome.window.label: outcome.rows_fetched for outcome in loaded}
        rows, partition_cols = repartition_by_group_size(
            rows, col(WINDOW_LABEL), row_counts, key
        ), [*partition_cols, TASK_COLUMN]
    rows = deduplicate_responses(rows, dataset.key, dataset.order, partition_cols).drop(
        TASK_COLUMN
    )
    is_unique = feed.places_by_date and set(dataset.key) <= set(rows.columns)
    return RunRows(rows, is_unique, feed.dirty_values(windows), dealt=bool(key))
