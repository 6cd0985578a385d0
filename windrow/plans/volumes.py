"""Plan load windows that respect a source's row cap.

Every plan starts from :func:`count_rows_by_day`, a single pre-aggregated pass over the date column.
Later steps process at most one row per calendar day, regardless of table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    element_at,
    get,
    greatest,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from windrow.datasets import ROW_CAP, SPLIT_THRESHOLD, EventDataset
from windrow.functions.dates import format_yyyymmdd, filter_valid_dates
from windrow.functions.windows import WINDOW_BOUNDS, DateRange, must_split
from windrow.operators.intervals import explode_days
from windrow.plans.windows import split_into_days, tile


def event_date_string(dataset: EventDataset) -> Column:
    """Return the event date as a ``YYYYMMDD`` string, without validating it."""
    date_col = col(dataset.date_column)
    is_string = dataset.type_of(dataset.date_column) == "string"
    return date_col if is_string else format_yyyymmdd(date_col.cast("date"))


def range_pushdown_filter(dataset: EventDataset, span: DateRange) -> Column:
    """Build a date range predicate for pushdown. Invalid strings that sort in range still pass."""
    date_col = col(dataset.date_column)
    start = lit(span.start)
    end = lit(span.end)
    if dataset.type_of(dataset.date_column) == "string":
        return date_col.between(format_yyyymmdd(start), format_yyyymmdd(end))
    return date_col.cast("date").between(start, end)


def filter_dated_events(
    rows: DataFrame, dataset: EventDataset, span: DateRange | None = None
) -> DataFrame:
    """Keep rows with a valid event date, within ``span`` if given, and add that date as ``day``."""
    candidates = (
        rows if span is None else rows.filter(range_pushdown_filter(dataset, span))
    )
    return filter_valid_dates(candidates, event_date_string(dataset), "day")


def count_rows_by_day(
    rows: DataFrame, dataset: EventDataset, span: DateRange | None = None
) -> DataFrame:
    """Return the ``row_count`` of each non-empty ``day``, including duplicates."""
    candidates = (
        rows if span is None else rows.filter(range_pushdown_filter(dataset, span))
    )
    daily_counts = candidates.groupBy(event_date_string(dataset).alias("day")).agg(
        count("*").alias("row_count")
    )
    return filter_valid_dates(daily_counts, "day", "day")


def with_window_row_counts(windows: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Add each window's ``row_count`` from :func:`count_rows_by_day`, or 0 if it is empty.

    Any extra columns in ``daily_counts``, such as the dataset name, are also used as join keys.
    """
    join_keys = daily_counts.drop("row_count").columns
    days = explode_days(windows, *WINDOW_BOUNDS).join(
        broadcast(daily_counts), join_keys, "left"
    )
    return days.groupBy(*windows.columns).agg(
        zeroifnull(F.sum("row_count")).alias("row_count")
    )


def flag_overflow(
    daily_counts: DataFrame,
    span: DateRange,
    grain: str,
    threshold: int = SPLIT_THRESHOLD,
) -> DataFrame:
    """Return each window in the range with its ``row_count`` and ``overflow`` (must split) flag."""
    window_counts = with_window_row_counts(
        tile(daily_counts.sparkSession, span, grain), daily_counts
    )
    return window_counts.withColumn("overflow", must_split("row_count", threshold))


def build_split_plan(
    daily_counts: DataFrame,
    span: DateRange,
    grain: str,
    threshold: int = SPLIT_THRESHOLD,
) -> DataFrame:
    """Return the windows a load would store. Days from a split window have a ``parent_start``."""
    flagged = flag_overflow(daily_counts, span, grain, threshold)
    daily_windows = with_window_row_counts(
        split_into_days(flagged.filter("overflow")), daily_counts
    ).drop("parent_end")
    unsplit_windows = flagged.filter(~col("overflow")).drop("overflow")
    return unsplit_windows.unionByName(daily_windows, allowMissingColumns=True)


def audit_truncation(
    daily_counts: DataFrame, threshold: int = SPLIT_THRESHOLD, row_cap: int = ROW_CAP
) -> DataFrame:
    """Flag days that reach the threshold on their own, and count the rows over the cap."""
    return daily_counts.withColumns(
        {
            "maybe_truncated": col("row_count") >= threshold,
            "rows_over_cap": greatest(col("row_count") - row_cap, lit(0)),
        }
    )


def bisect_date_range(
    daily_counts: DataFrame, span: DateRange, threshold: int = SPLIT_THRESHOLD
) -> DataFrame:
    """Bisect the range until every multi-day window is below the threshold.

    In an odd-length window, the earlier half gets the extra day. Split points don't depend on the
    data, so each day lists its candidate windows and one aggregation counts them all, avoiding a
    pass per level. A window is a leaf if its parent had to split and it does not.
    """

    def append_child_window(path: Column, depth: Column) -> Column:
        start, end = (element_at(path, -1)[bound] for bound in WINDOW_BOUNDS)
        midpoint = date_add(start, shiftright(datediff(end, start), 1))
        child = when(
            col("day") <= midpoint, _window_node(start, midpoint, depth, start)
        ).otherwise(_window_node(date_add(midpoint, 1), end, depth, start))
        return when(start < end, array_append(path, child)).otherwise(path)

    root = _window_node(lit(span.start), lit(span.end), lit(0), lit(span.start))
    depths = sequence(lit(1), lit(span.days.bit_length()))
    candidates = (
        _fill_missing_days(daily_counts, span)
        .select(
            inline(aggregate(depths, array(root), append_child_window)), "row_count"
        )
        .groupBy(*WINDOW_BOUNDS, "depth", "parent_start")
        .agg(F.sum("row_count").alias("row_count"))
    )
    parent_row_count = F.sum("row_count").over(
        Window.partitionBy("depth", "parent_start")
    )
    flagged = candidates.withColumn(
        "reached", (col("depth") == 0) | (parent_row_count >= threshold)
    )
    leaves = flagged.filter(col("reached") & ~must_split("row_count", threshold))
    return leaves.select(
        *WINDOW_BOUNDS, "depth", "row_count", _still_full_flag(threshold)
    )


def pack_days_into_windows(
    daily_counts: DataFrame, span: DateRange, threshold: int = SPLIT_THRESHOLD
) -> DataFrame:
    """Greedily pack the range into the fewest windows that stay below the threshold.

    A day that reaches the threshold gets its own window. Each window's start depends on where the
    previous one ended, so the starts are computed by folding over an array with one count per day.
    """

    def add_day(acc: Column, day: Column) -> Column:
        running_count = acc["open_rows"] + day["row_count"]
        is_new_window = (size(acc["starts"]) == 0) | (running_count >= threshold)
        starts = when(is_new_window, array_append(acc["starts"], day["day"]))
        return struct(
            starts.otherwise(acc["starts"]).alias("starts"),
            when(is_new_window, day["row_count"])
            .otherwise(running_count)
            .alias("open_rows"),
        )

    initial_state = struct(
        array().cast("array<date>").alias("starts"),
        lit(0).cast("bigint").alias("open_rows"),
    )
    sorted_days = sort_array(collect_list(struct("day", "row_count")))
    window_starts = _fill_missing_days(daily_counts, span).agg(
        aggregate(sorted_days, initial_state, add_day)["starts"].alias("starts")
    )

    def build_window(start: Column, index: Column) -> Column:
        end = coalesce(date_sub(get("starts", index + 1), 1), lit(span.end))
        return struct(
            (index + 1).alias("window_no"),
            start.alias("window_start"),
            end.alias("window_end"),
        )

    windows = window_starts.select(inline(transform("starts", build_window)))
    return with_window_row_counts(windows, daily_counts).select(
        "*", _still_full_flag(threshold)
    )


def _fill_missing_days(daily_counts: DataFrame, span: DateRange) -> DataFrame:
    date_spine = tile(daily_counts.sparkSession, span, "day").select(
        col("window_start").alias("day")
    )
    return date_spine.join(broadcast(daily_counts), "day", "left").fillna(
        {"row_count": 0}
    )


def _window_node(
    start: Column, end: Column, depth: Column, parent_start: Column
) -> Column:
    field_names = (*WINDOW_BOUNDS, "depth", "parent_start")
    return struct(
        *[
            c.alias(name)
            for c, name in zip((start, end, depth, parent_start), field_names)
        ]
    )


def _still_full_flag(threshold: int) -> Column:
    return (col("row_count") >= threshold).alias("still_full")
