"""Deduplication of events whose key includes the event date, keeping the last row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from windrow.datasets import EventDataset
from windrow.functions.dates import format_yyyymmdd
from windrow.operators.dealing import TASK_COLUMN, repartition_by_group_size
from windrow.operators.dedup import keep_last
from windrow.plans.volumes import count_rows_by_day, event_date_string


def keep_last_by_day(
    df: DataFrame, dataset: EventDataset, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`keep_last`, with a smaller shuffle that co-locates adjacent days.

    Row counts per day are collected to the driver first. The size of that result is bounded by the
    number of calendar days, not by the data volume.
    """
    if dataset.date_column not in key:
        return keep_last(df, key, order_by)
    daily_counts = dict(
        count_rows_by_day(df, dataset)
        .select(format_yyyymmdd("day"), "row_count")
        .collect()
    )
    repartitioned_df = repartition_by_group_size(
        df, event_date_string(dataset), daily_counts, key
    )
    return keep_last(repartitioned_df, [*key, TASK_COLUMN], order_by).drop(TASK_COLUMN)
