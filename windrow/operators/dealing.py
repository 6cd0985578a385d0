"""Repartition groups of known size into partitions of bounded size, in a single shuffle.

Rows from the same window or day stay co-located. They compress far better than rows hash-partitioned
by the full key, and the task that deduplicates them can write them without another shuffle.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, floor, lit, pmod, xxhash64

TASK_COLUMN = "_task"
ROWS_PER_TASK = 300_000

# Opening a group's file costs about as much as processing this many rows.
_ROWS_PER_FILE = 2000


def repartition_by_group_size(
    df: DataFrame,
    group_expr: Column,
    group_sizes: Mapping[str, int],
    key_cols: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Repartition by a new :data:`TASK_COLUMN`. Groupings that include it need no further shuffle.

    Adjacent small groups share a partition, and large groups are split by a hash of ``key_cols``.
    Rows with the same group and key are always co-located, so one task sees all duplicates of a key.

    Args:
        group_expr: String expression that identifies each row's group.
        group_sizes: Row count per group, such as per calendar day. Used only for load balancing;
            rows in unlisted groups are hashed across all partitions.
    """
    spark = df.sparkSession
    group_names = sorted(group_sizes)
    weights = [group_sizes[name] + _ROWS_PER_FILE for name in group_names]
    *offsets, total_weight = itertools.accumulate(weights, initial=0)
    num_partitions = max(
        -(-total_weight // rows_per_task), spark.sparkContext.defaultParallelism
    )
    split_counts = [-(-group_sizes[name] // rows_per_task) or 1 for name in group_names]
    lookup_columns = {
        "_group": pa.array(group_names, pa.string()),
        "_start": pa.array(offsets, pa.int64()),
        "_pieces": pa.array(split_counts, pa.int64()),
        "_step": pa.array(
            [weight // n for weight, n in zip(weights, split_counts)], pa.int64()
        ),
    }
    lookup_df = broadcast(spark.createDataFrame(pa.table(lookup_columns)))
    key_hash = xxhash64(*key_cols)
    position = col("_start") + pmod(key_hash, "_pieces") * col("_step")
    partition_id = coalesce(
        floor(position * num_partitions / (total_weight or 1)),
        pmod(key_hash, lit(num_partitions)),
    )
    assigned_df = df.join(lookup_df, group_expr == col("_group"), "left").withColumn(
        TASK_COLUMN, partition_id.cast("int")
    )
    return assigned_df.drop(*lookup_columns).repartitionById(
        num_partitions, col(TASK_COLUMN)
    )
