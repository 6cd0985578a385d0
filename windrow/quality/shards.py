"""Detect keys duplicated across shards of a pull, where request order decides which row is kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, max_by

from windrow.datasets import SnapshotDataset
from windrow.functions.values import concat_matching_labels
from windrow.operators.union import SHARD_NO, select_shards


def find_shard_conflicts(pulls: DataFrame, dataset: SnapshotDataset) -> DataFrame:
    """Return conflicting keys per pull, with ``shards`` in request order and ``winning_shard``."""
    shard = col(dataset.shard_column)
    shard_flags = {name: bool_or(shard == name) for name in dataset.shards}
    shards_per_key = (
        select_shards(pulls, dataset.shard_column, dataset.shards)
        .groupBy(dataset.pull_column, *dataset.key)
        .agg(
            concat_matching_labels(shard_flags).alias("shards"),
            max_by(shard, SHARD_NO).alias("winning_shard"),
            count("*").alias("row_count"),
        )
    )
    return shards_per_key.filter(col("shards") != col("winning_shard"))
