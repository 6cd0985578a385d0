"""Plan the work for queued load requests without calling the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from windrow.datasets import EVENT_PRESETS
from windrow.functions.dates import day_count
from windrow.functions.values import case_when
from windrow.functions.windows import WINDOW_BOUNDS, WindowGrid
from windrow.operators.skew import salted_join
from windrow.plans.manifest import (
    TARGET_KEY,
    compute_high_water_marks,
    get_stored_windows,
)
from windrow.plans.ranges import filter_valid_requests
from windrow.plans.windows import explode_windows
from windrow.sources.calls import CallPolicy


def preset_split_threshold() -> Column:
    """Return the split threshold for each row's ``dataset``, or null if it never splits."""
    return case_when("dataset", {d.name: lit(d.split_threshold) for d in EVENT_PRESETS})


def explode_request_windows(
    requests: DataFrame, start_column: str = "range_start"
) -> DataFrame:
    """Explode already validated requests into one row per window.

    Each request expands to hundreds of rows, so the input is first repartitioned across all cores.
    """
    num_partitions = requests.sparkSession.sparkContext.defaultParallelism
    return explode_windows(
        requests.repartition(num_partitions, "request_id"), _request_grid(start_column)
    )


def get_planned_windows(requests: DataFrame) -> DataFrame:
    """Return one row per valid request and window."""
    return explode_request_windows(filter_valid_requests(requests))


def get_windows_to_fetch(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the planned windows missing from their store, plus all windows of forced requests.

    Only a loaded window with identical bounds counts as ``already_stored``; overlap isn't enough.
    """
    planned = get_planned_windows(requests).select(
        "request_id", *TARGET_KEY, *WINDOW_BOUNDS, "force"
    )
    stored = get_stored_windows(manifest).drop("run_seq").withColumn("found", lit(True))
    joined = salted_join(
        planned, stored, [*TARGET_KEY, *WINDOW_BOUNDS], "left", spread_by=["request_id"]
    )
    return joined.filter(isnull("found") | col("force")).select(
        "request_id", *WINDOW_BOUNDS, isnotnull("found").alias("already_stored")
    )


def compute_resume_ranges(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compute each request's effective start and remaining days from its store's high-water mark.

    A resuming request always starts after ``mark``, even when forced. The grain is ignored.
    """
    valid_requests = filter_valid_requests(
        requests.withColumn("grain", lit(None).cast("string"))
    )
    high_water_marks = compute_high_water_marks(manifest).select(
        *TARGET_KEY, col("last_end_date").alias("mark")
    )
    joined = salted_join(
        valid_requests,
        high_water_marks,
        TARGET_KEY,
        "left",
        spread_by=["request_id"],
        counted_on=requests,
    )
    effective_start = greatest("range_start", when(col("resume"), date_add("mark", 1)))
    return joined.select(
        "request_id",
        "mark",
        effective_start.alias("effective_start"),
        "range_end",
        greatest(day_count(effective_start, "range_end"), lit(0)).alias("days_left"),
    )


def estimate_call_budgets(
    requests: DataFrame, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Estimate the calls and rate-limited seconds per valid request, assuming an empty store.

    The minimum assumes no window splits, and the maximum that every splittable window does. Both
    are computed from the range without generating windows. At week or month grain, only the first
    and last windows can be a single day, which can't be split.
    """
    grid = _request_grid()
    num_windows = col("min_calls").cast("int")

    def is_single_day(index: Column) -> Column:
        bounds = grid.bounds(index)
        return (bounds["window_start"] == bounds["window_end"]).cast("int")

    num_single_days = when(col("grain") == "day", num_windows).otherwise(
        least(is_single_day(lit(0)) + is_single_day(num_windows - 1), num_windows)
    )
    split_calls = when(preset_split_threshold().isNull(), 0).otherwise(
        col("day_count") - num_single_days
    )
    call_counts = (
        filter_valid_requests(requests)
        .withColumn("min_calls", grid.size().cast("bigint"))
        .select(
            "request_id",
            "min_calls",
            (col("min_calls") + split_calls).alias("max_calls"),
        )
    )
    return call_counts.withColumns(
        {
            f"{bound}_seconds": (col(f"{bound}_calls") - 1) * policy.interval
            for bound in ("min", "max")
        }
    )


def _request_grid(start_column: str = "range_start") -> WindowGrid:
    """Return the window grid for each valid request, starting at ``start_column``."""
    return WindowGrid(col("grain"), col(start_column), col("range_end"))
