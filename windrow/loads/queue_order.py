"""Resolve the effective start date of each queued request.

A resuming request starts after the watermark left by the preceding requests, and that start date
shifts its weekly window grid. A run almost always leaves the watermark at the end of its range, so
all start dates and window statuses are first computed in bulk under that assumption. If a run's
actual watermark differs and shifts a later start date, its store is recomputed with the corrected
values. Each iteration fixes at least the first incorrect start date of every store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_add,
    greatest,
    isnotnull,
    lag,
    nvl2,
    when,
)

from windrow.operators.union import union_by_name
from windrow.plans.manifest import SKIPPED, TARGET_KEY, has_status
from windrow.session import materialize

_SUBMISSION_ORDER = ("submitted_at", "request_id")


def sequence_requests(
    requests: DataFrame,
    history: DataFrame,
    watermarks: DataFrame,
    plan_windows: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Convert valid requests to runs, and return them with their windows from ``plan_windows``.

    Each run has an ``effective_start``, a ``run_seq`` and a ``last_end_date``, the watermark after
    the run. A request with nothing to load after the watermark has a null ``run_seq``.

    Args:
        history: The existing manifest entries.
        watermarks: The high-water marks computed from ``history``.
    """
    last_runs = history.groupBy(*TARGET_KEY).agg(F.max("run_seq").alias("runs_before"))
    saved_watermarks = watermarks.select(
        *TARGET_KEY, col("last_end_date").alias("saved_mark")
    )
    option_columns = ("grain", "resume", "force", "range_start", "range_end")
    estimated_runs = (
        requests.select(
            *TARGET_KEY,
            *_SUBMISSION_ORDER,
            *option_columns,
            col("range_end").alias("reached"),
        )
        .join(last_runs, list(TARGET_KEY), "left")
        .join(saved_watermarks, list(TARGET_KEY), "left")
        .fillna({"resume": False, "force": False, "runs_before": 0})
    )
    pending_runs = materialize(_propagate_watermarks(estimated_runs), "runs")
    runs = []
    windows = []
    while not runs or not pending_runs.isEmpty():
        planned_windows = materialize(plan_windows(pending_runs), "windows")
        validated_runs = materialize(
            _validate_run_starts(pending_runs, planned_windows), "runs"
        )
        pending_runs = validated_runs.filter("shifted").drop("shifted")
        runs.append(validated_runs.filter(~col("shifted")))
        windows.append(planned_windows.join(pending_runs, "request_id", "left_anti"))
    return union_by_name(runs), union_by_name(windows)


def _validate_run_starts(runs: DataFrame, windows: DataFrame) -> DataFrame:
    """Recompute runs from their actual watermarks, flagging stores where a start has ``shifted``."""
    fetched_windows = windows.filter(~has_status(SKIPPED))
    actual_ends = fetched_windows.groupBy("request_id").agg(
        F.max("window_end").alias("reached")
    )
    # A request that didn't run keeps its estimate, since it may run if the prior watermark changes.
    reached = nvl2("run_seq", "reached", "range_end")
    attempted_runs = runs.drop("reached").join(actual_ends, "request_id", "left")
    attempted_runs = attempted_runs.withColumns(
        {"reached": reached, "tried_start": col("effective_start")}
    )
    any_start_changed = bool_or(col("effective_start") != col("tried_start"))
    shifted = any_start_changed.over(Window.partitionBy(*TARGET_KEY))
    return (
        _propagate_watermarks(attempted_runs)
        .withColumn("shifted", shifted)
        .drop("tried_start")
    )


def _propagate_watermarks(requests: DataFrame) -> DataFrame:
    """Derive start dates, run numbers and watermarks from each request's nullable ``reached`` date.

    A resumed run can only advance the watermark, while a non-resuming run resets it to the date
    that run reached. The watermark is therefore the maximum date reached since the last reset.
    """
    submission_window = Window.partitionBy(*TARGET_KEY).orderBy(*_SUBMISSION_ORDER)
    since_reset_window = Window.partitionBy(*TARGET_KEY, "resets").orderBy(
        *_SUBMISSION_ORDER
    )
    saved_watermark = when(col("resets") == 0, col("saved_mark"))
    previous_watermark = coalesce(
        lag("last_end_date").over(submission_window), "saved_mark"
    )
    effective_start = greatest(
        "range_start", when(col("resume"), date_add(previous_watermark, 1))
    )
    should_run = col("effective_start") <= col("range_end")
    run_seq = col("runs_before") + count_if(should_run).over(submission_window)
    reset_count = count_if(~col("resume") & isnotnull("reached")).over(
        submission_window
    )
    return (
        requests.withColumn("resets", reset_count)
        .withColumn(
            "last_end_date",
            greatest(F.max("reached").over(since_reset_window), saved_watermark),
        )
        .withColumn("effective_start", effective_start)
        .withColumn("run_seq", when(should_run, run_seq))
        .drop("resets")
    )
