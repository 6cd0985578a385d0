"""Publish a source table's current rows to a fixed path for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from windrow.datasets import Dataset, SnapshotDataset
from windrow.operators.dedup import deduplicate_responses
from windrow.operators.union import SHARD_NO
from windrow.sources.table_source import TableSource
from windrow.storage.store import Store


def publish_current(store: Store, source_df: DataFrame, dataset: Dataset) -> str:
    """Overwrite ``curated/DATASET`` with the latest source row per key, and return that path.

    Snapshot datasets use only the latest pull; an empty pull writes an empty table with the same
    schema. Event datasets are not filtered by date; an empty source leaves the curated table
    unchanged. The output uses the store's file format and contains the order columns and fields.
    """
    curated = store.curated(dataset)
    if isinstance(dataset, SnapshotDataset):
        snapshot_df = TableSource(source_df).snapshots(dataset).rows
        current_df = deduplicate_responses(
            snapshot_df, dataset.key, [SHARD_NO, *dataset.order]
        )
        curated.write(current_df.select(*dataset.stored_columns))
    elif not source_df.isEmpty():
        events_df = source_df.select(*dataset.stored_columns)
        curated.write(deduplicate_responses(events_df, dataset.key, dataset.order))
    return curated.path
