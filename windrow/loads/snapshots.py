"""Full snapshot loads for dimension tables."""

from __future__ import annotations

from dataclasses import replace

from windrow.datasets import SnapshotDataset
from windrow.loads.commit import quarantine_values
from windrow.loads.summary import RunSummary
from windrow.operators.dedup import deduplicate_responses
from windrow.operators.union import SHARD_NO
from windrow.sources.base import Snapshots, Source
from windrow.storage.store import Store


def load_snapshot(store: Store, source: Source, dataset: SnapshotDataset) -> RunSummary:
    """Write the source's snapshot to its raw date partition and publish it as the curated table.

    Rows are deduplicated by key, keeping the last row of the last requested shard. Even an empty
    snapshot overwrites its date partition and the curated table. If the source returns several
    snapshots, they are stored in a single write and the summary describes the latest.
    """
    return store_snapshots(store, dataset, source.snapshots(dataset))


def store_snapshots(
    store: Store, dataset: SnapshotDataset, snapshots: Snapshots
) -> RunSummary:
    """Write snapshots that have already been fetched. See :func:`load_snapshot`."""
    rows = deduplicate_responses(
        snapshots.rows, dataset.key, [SHARD_NO, *dataset.order], within=["run_date"]
    )
    raw_table = replace(store.raw(dataset), rebalance=len(snapshots.run_dates) > 1)
    partition_row_counts = raw_table.replace_partitions(
        rows.drop(SHARD_NO), snapshots.run_dates
    )
    if snapshots.dirty is not None:
        quarantine_values(
            store,
            dataset,
            snapshots.dirty,
            snapshots.run_dates,
            not snapshots.dirty.isEmpty(),
        )

    latest_date = max(snapshots.run_dates)
    store.curated(dataset).write(raw_table.read([latest_date]))
    row_count = partition_row_counts[str(latest_date)]
    request_count = len(dataset.shards) or 1
    return RunSummary(
        dataset.name,
        window_count=request_count,
        row_count=row_count,
        file_count=2,
        fetch_count=request_count,
        curated_rows=row_count,
    )
