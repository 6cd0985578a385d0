"""Union helpers for shards in request order and for DataFrames with differing schemas."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit

SHARD_NO = "shard_no"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def select_shards(df: DataFrame, shard_column: str, shards: Sequence[str]) -> DataFrame:
    """Select the requested shards in a single scan and add a 1-based ``shard_no``.

    Values must match exactly. If ``shards`` is empty, all rows belong to shard 1. A shard listed
    twice gets its last position, because its later response would take precedence.
    """
    if not shards:
        return df.withColumn(SHARD_NO, lit(1))
    requested = df.filter(col(shard_column).isin(*shards))
    return requested.withColumn(SHARD_NO, shard_number(shard_column, shards))


def shard_number(shard_column: str, shards: Sequence[str]) -> Column:
    """Return the 1-based position of the last occurrence of each row's value in ``shards``."""
    position_from_end = array_position(lit(list(reversed(shards))), col(shard_column))
    return (len(shards) + 1 - position_from_end).cast("int")
