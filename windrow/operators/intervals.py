"""Date interval operators. Both bounds are inclusive.

Input is first reduced to one row per group and day or block of days, using partial aggregation.
Window partition sizes are therefore bounded by the date range rather than the input row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from windrow.functions.values import ColumnOrName

_BLOCK_DAYS = 32


def explode_days(
    df: DataFrame, start_col: str, end_col: str, output_col: str = "day"
) -> DataFrame:
    """Explode each interval into one row per day from ``start_col`` through ``end_col``."""
    offsets = when(
        col(start_col) <= col(end_col), sequence(lit(0), datediff(end_col, start_col))
    )
    return df.withColumn(output_col, explode(offsets)).withColumn(
        output_col, date_add(start_col, output_col)
    )


def day_block_id(day: ColumnOrName) -> Column:
    """Return the ID of the 32-day block that contains ``day``."""
    return floor(unix_date(day) / _BLOCK_DAYS).cast("int")


def explode_blocks(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each interval into one row per 32-day ``block``, with covered days as a bit ``mask``.

    Interval unions and overlaps can then be computed with equi-joins and bitwise aggregates.
    """
    block_ids = when(
        col(start_col) <= col(end_col),
        sequence(day_block_id(start_col), day_block_id(end_col)),
    )
    block_start = col("block") * _BLOCK_DAYS
    start_bit = greatest(unix_date(start_col) - block_start, lit(0))
    end_bit_exclusive = least(unix_date(end_col) - block_start + 1, lit(_BLOCK_DAYS))
    mask = _power_of_two(end_bit_exclusive) - _power_of_two(start_bit)
    return df.withColumn("block", explode(block_ids)).withColumn("mask", mask)


def assign_spans(
    daily_df: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add each interval's ``span_start``. The input must already be aggregated by day.

    A span is a contiguous run of overlapping or adjacent intervals in a group (gaps and islands).
    """
    group_window = Window.partitionBy(*group_cols).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_span_start = coalesce(datediff(start_col, prev_max_end) > 1, lit(True))
    marked_df = daily_df.withColumn("span_start", when(is_span_start, col(start_col)))
    return marked_df.withColumn("span_start", F.max("span_start").over(group_window))


def merge_spans(
    df: DataFrame, group_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge each group's intervals into disjoint spans (``span_start``, ``span_end``)."""
    daily_df = df.groupBy(*group_cols, start_col).agg(F.max(end_col).alias(end_col))
    assigned_df = assign_spans(daily_df, group_cols, start_col, end_col)
    return assigned_df.groupBy(*group_cols, "span_start").agg(
        F.max(end_col).alias("span_end")
    )


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), exponent)
