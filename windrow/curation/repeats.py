"""Keep-last deduplication with duplicate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from windrow.datasets import Dataset
from windrow.operators.dedup import (
    get_available_key,
    keep_last,
    keep_last_with_aggregates,
)


def dedup_keep_last(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest row per business key, with the key columns and stored columns."""
    required_columns = dict.fromkeys((*dataset.stored_columns, *dataset.key))
    return keep_last(df.select(*required_columns), dataset.key, dataset.order)


def dedup_with_version_count(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest row per business key, with the key's row count as ``version_count``."""
    stored_df = df.select(*dataset.stored_columns)
    return keep_last_with_aggregates(
        stored_df, dataset.key, dataset.order, version_count=count("*")
    )


def dedup_by_available_key(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Deduplicate on the key columns present in the dataset's fields, keeping the latest row.

    ``merged_events`` counts the distinct full keys merged into each row; 1 means no event was lost.
    """
    events_df = dedup_keep_last(df, dataset).select(*dataset.stored_columns)
    key = get_available_key(dataset.key, dataset.fields)
    if not key:
        raise ValueError(
            f"{dataset.name}: the fields {dataset.fields} include no key column"
        )
    return keep_last_with_aggregates(
        events_df, key, dataset.order, merged_events=count("*")
    )
