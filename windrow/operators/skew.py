"""Skew-aware joins and ordered scans that distribute a hot key across many tasks.

Keys are hashed into a fixed number of buckets, so counting them shuffles a histogram rather than a
row per key. A bucket is hot when it holds more rows than the average shuffle partition. There are
always fewer hot buckets than partitions, so the list is small enough to inline in query plans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lag,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from windrow.sizing import get_shuffle_partitions

# A hot key gets this many salts per average partition's worth of rows, so that salted keys which
# hash to the same partition don't overload it.
_SALTS_PER_FAIR_SHARE = 4
# Other keys in a hot bucket are salted too, which grows a lookup table by at most about 1/16.
_BUCKETS_PER_PARTITION = 64


@dataclass(frozen=True)
class HotKeys:
    """The total number of hash ``buckets`` and the salt count of each hot bucket (``pieces``)."""

    buckets: int
    pieces: Mapping[int, int]

    def pieces_of(self, key_columns: Sequence[str]) -> Column:
        """Return the salt count for each row's key, which is 1 unless the key is hot."""
        if not self.pieces:
            return lit(1)
        salts_by_bucket = expr(
            f"map({', '.join(f'{b}, {n}' for b, n in self.pieces.items())})"
        )
        return coalesce(
            salts_by_bucket[_hash_bucket(key_columns, self.buckets)], lit(1)
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Perform a :func:`salted_join` using these precomputed hot keys."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would return the copied lookup rows")
        if not self.pieces:
            return df.join(lookup_df, list(on), how)
        num_salts = self.pieces_of(on)
        left = df.withColumn("_salt", pmod(xxhash64(*spread_by), num_salts).cast("int"))
        right = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        return left.join(right, [*on, "_salt"], how).drop("_salt")


def detect_hot_keys(df: DataFrame, key_columns: Sequence[str]) -> HotKeys:
    """Detect keys that would overload a task, in a single pass over the key columns."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_buckets = num_partitions * _BUCKETS_PER_PARTITION
    bucket_counts = df.groupBy(
        _hash_bucket(key_columns, num_buckets).alias("bucket")
    ).count()
    with_total = bucket_counts.rollup("bucket").agg(F.sum("count").alias("count"))
    top_buckets = dict(
        with_total.orderBy(desc("count")).limit(num_partitions + 1).collect()
    )
    total_rows = top_buckets.pop(None, 0)
    salts_by_bucket = {
        bucket: -(-count * num_partitions * _SALTS_PER_FAIR_SHARE // total_rows)
        for bucket, count in sorted(top_buckets.items())
        if count * num_partitions > total_rows
    }
    return HotKeys(num_buckets, salts_by_bucket)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to an unskewed ``lookup_df``, salting the hot join keys.

    Only lookup rows in hot buckets are replicated. The salt is a deterministic hash rather than a
    random number, so a retried task sends every row to the same partition.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: Columns of ``df`` to hash into the salt. They should vary within a join key.
        counted_on: A cheaper DataFrame with the same key distribution, used to detect hot keys.
    """
    hot_keys = detect_hot_keys(df if counted_on is None else counted_on, on)
    return hot_keys.join(df, lookup_df, on, how, spread_by=spread_by)


def scan_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    *,
    slice_by: Column,
    weight: str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute a running total and lag per group, splitting hot groups across tasks.

    Adds ``running``, the cumulative row count (or sum of ``weight``) including the current row,
    and ``previous``, a struct of the preceding row's ``order_by`` and ``carry`` columns.
    ``order_by`` must be unique within each group.

    Hot groups are partitioned by ``slice_by``, which must be non-null and non-decreasing in
    ``order_by``. Slices are scanned in parallel, and only one summary row per slice is processed
    sequentially. Null group keys compare equal.
    """
    increment = col(weight) if weight else lit(1)
    lag_struct = struct(order_by, *carry)
    is_hot = detect_hot_keys(df, group_by).pieces_of(group_by) > 1
    sliced = df.withColumn("_slice", when(is_hot, slice_by))

    slice_summaries = (
        sliced.filter(is_hot)
        .groupBy(*group_by, "_slice")
        .agg(
            F.sum(increment).alias("_total"),
            max_by(lag_struct, order_by).alias("_last"),
        )
    )
    group_window = Window.partitionBy(*group_by).orderBy("_slice")
    slice_offsets = slice_summaries.select(
        struct(*group_by, "_slice").alias("_place"),
        (F.sum("_total").over(group_window) - col("_total")).alias("_total_before"),
        lag("_last").over(group_window).alias("_last_before"),
    )

    # Using the struct as the key lets the window and the join share one shuffle and be null-safe.
    slice_window = Window.partitionBy("_place").orderBy(order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    value_columns = [name for name in df.columns if name not in group_by]
    scanned = sliced.select(
        struct(*group_by, "_slice").alias("_place"), *value_columns
    ).withColumns(
        {
            "running": F.sum(increment).over(running_window),
            "previous": lag(lag_struct).over(slice_window),
        }
    )
    return scanned.join(slice_offsets, "_place", "left").select(
        *[
            col("_place")[name].alias(name) if name in group_by else name
            for name in df.columns
        ],
        (col("running") + coalesce("_total_before", lit(0))).alias("running"),
        coalesce("previous", "_last_before").alias("previous"),
    )


def _hash_bucket(key_columns: Sequence[str], num_buckets: int) -> Column:
    return pmod(xxhash64(*key_columns), lit(num_buckets)).cast("int")
