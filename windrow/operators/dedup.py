"""Deduplicate rows by business key, keeping the last row."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    max_by,
    nanvl,
    row_number,
    struct,
    when,
)

from windrow.sizing import tune_partition_sizes

_log = logging.getLogger(__name__)

_INTEGER_TYPES = ("int", "bigint")
_FIXED_WIDTH_TYPES = (
    *_INTEGER_TYPES,
    "boolean",
    "float",
    "double",
    "date",
    "timestamp",
    "timestamp_ntz",
)


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last complete row per key, ordered by ``order_cols`` with nulls first.

    Spark applies the aggregate or the rank limit on both sides of the shuffle, so each task
    shuffles at most one row per key, regardless of the number of duplicates.
    :func:`tune_partition_sizes` bounds the number of keys per task.
    """
    if _fits_hash_aggregate(
        df, [name for name in df.columns if name not in key_cols], order_cols
    ):
        return keep_last_with_aggregates(df, key_cols, order_cols)
    rank_window = Window.partitionBy(*key_cols).orderBy(
        *[desc(name) for name in order_cols]
    )
    ranked_df = tune_partition_sizes(df).withColumn(
        "_rank", row_number().over(rank_window)
    )
    return ranked_df.filter(col("_rank") == 1).drop("_rank")


def keep_last_with_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Like :func:`keep_last`, but also aggregate over all rows of each key in the same shuffle.

    An aggregate with the same name as an existing column replaces that column.
    """
    retained_cols = [name for name in df.columns if name not in aggregates]
    last_row = last_values(
        df, [name for name in retained_cols if name not in key_cols], order_cols
    )
    grouped_df = (
        tune_partition_sizes(df)
        .groupBy(*key_cols)
        .agg(
            last_row.alias("_winner"),
            *[agg_expr.alias(name) for name, agg_expr in aggregates.items()],
        )
    )
    return grouped_df.select(*key_cols, "_winner.*", *aggregates).select(
        *retained_cols, *aggregates
    )


def last_values(
    df: DataFrame,
    value_cols: Sequence[str],
    order_cols: Sequence[str],
    among: Column | None = None,
) -> Column:
    """Build an aggregate struct of the last row's ``value_cols``, optionally filtered by ``among``."""

    def apply_filter(sort_key: Column) -> Column:
        return sort_key if among is None else when(among, sort_key)

    if not _fits_hash_aggregate(df, value_cols, order_cols):
        return max_by(struct(*value_cols), apply_filter(struct(*order_cols)))
    sort_key = apply_filter(coalesce(order_cols[0], lit(-(2**63))))
    return struct(*[max_by(name, sort_key).alias(name) for name in value_cols])


def drop_exact_duplicates(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Keep the first of each set of rows that differ only in ``order_cols``, treating NaN as null."""
    compare_cols = [
        (
            nanvl(name, lit(None).cast(dtype)).alias(name)
            if dtype in ("float", "double")
            else name
        )
        for name, dtype in df.dtypes
        if name not in order_cols
    ]
    deduped_df = (
        tune_partition_sizes(df)
        .groupBy(*compare_cols)
        .agg(F.min(struct(*order_cols)).alias("_first"))
    )
    return deduped_df.select("*", "_first.*").select(*df.columns)


def get_available_key(key_cols: Sequence[str], columns: Iterable[str]) -> list[str]:
    """Return the key columns present in ``columns``, logging a warning if any are missing."""
    available_cols = set(columns)
    missing_cols = [name for name in key_cols if name not in available_cols]
    if missing_cols:
        _log.warning(
            "key columns %s are missing, so distinct events may be merged", missing_cols
        )
    return [name for name in key_cols if name in available_cols]


def deduplicate_responses(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate the rows of each response; ``within`` lists the columns that identify a response.

    Keeps the last row per key, using whichever key columns are present. If none are present, only
    exact duplicates are removed.
    """
    available_key = get_available_key(key_cols, df.columns)
    return (
        keep_last(df, [*available_key, *within], order_cols)
        if available_key
        else drop_exact_duplicates(df, order_cols)
    )


def _fits_hash_aggregate(
    df: DataFrame, value_cols: Sequence[str], order_cols: Sequence[str]
) -> bool:
    """Return whether the aggregation buffer is fixed-width, so Spark can hash-aggregate without sorting."""
    dtypes = dict(df.dtypes)
    has_single_integer_order = (
        len(order_cols) == 1 and dtypes[order_cols[0]] in _INTEGER_TYPES
    )
    return has_single_integer_order and all(
        dtypes[name] in _FIXED_WIDTH_TYPES for name in value_cols
    )
