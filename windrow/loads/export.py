"""Export a curated table as plain files for external tools."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from windrow.datasets import Dataset, EventDataset
from windrow.functions.windows import WINDOW_BOUNDS
from windrow.operators.union import shard_number
from windrow.storage.files import exists, write_files
from windrow.storage.store import Store


def export_curated(
    store: Store, dataset: Dataset, path: str, file_format: str = "csv"
) -> None:
    """Write the curated table to a new directory as plain files, without load metadata columns.

    Reading the files in name order yields the rows in load order: by window or shard, then by
    position in the response. The sort is range-partitioned, so a large window spans several tasks.
    """
    curated = store.curated(dataset)
    if not curated.exists():
        raise ValueError(f"{store.root} has no curated {dataset.name}")
    if exists(store.spark, path):
        raise ValueError(f"{path} exists already")
    rows = curated.read()
    sorted_rows = rows.orderBy(
        *_shard_sort_columns(dataset, rows.columns), *dataset.order
    )
    write_files(
        sorted_rows.select(*dataset.fields_among(rows.columns)), path, file_format
    )


def _shard_sort_columns(dataset: Dataset, columns: list[str]) -> list[Column]:
    if isinstance(dataset, EventDataset):
        return [col(bound) for bound in WINDOW_BOUNDS]
    is_sharded = dataset.shards and dataset.shard_column in columns
    return [shard_number(dataset.shard_column, dataset.shards)] if is_sharded else []
