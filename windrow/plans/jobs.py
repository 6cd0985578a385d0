"""Predefined planning jobs over the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from windrow.datasets import HISTORY_RANGE, UNLOCKS
from windrow.functions.windows import WINDOW_BOUNDS, DateRange
from windrow.operators.union import union_by_name
from windrow.plans import late_rows, ranges, requests, volumes
from windrow.sources.tables import union_dataset_reports, read_table

_MID_MONTH_RANGE = DateRange(date(2019, 1, 15), date(2025, 3, 2))


def resolve_ranges(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the validation status and resolved date range of each queued request."""
    validated = ranges.validate_requests(
        read_table(spark, data_dir, "load_requests"), strict
    )
    return validated.select(
        "request_id", "status", "range_start", "range_end", "day_count"
    )


def plan_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid queued request's date range into day, week or month windows."""
    planned = requests.get_planned_windows(read_table(spark, data_dir, "load_requests"))
    return planned.select("request_id", "window_no", "grain", *WINDOW_BOUNDS)


def pending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the windows each queued request would fetch, given those already stored."""
    return requests.get_windows_to_fetch(
        read_table(spark, data_dir, "load_requests"),
        read_table(spark, data_dir, "load_manifest"),
    )


def resume_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each queued request's effective start date from its store's high-water mark."""
    return requests.compute_resume_ranges(
        read_table(spark, data_dir, "load_requests"),
        read_table(spark, data_dir, "load_manifest"),
    )


def call_budget_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minimum and maximum source calls and rate-limited time per queued request."""
    return requests.estimate_call_budgets(read_table(spark, data_dir, "load_requests"))


def window_overflow(
    spark: SparkSession, data_dir: str, span: DateRange = HISTORY_RANGE
) -> DataFrame:
    """Flag overflowing share-unlock windows at weekly and monthly grain, for comparison."""
    daily_counts = _unlock_day_counts(spark, data_dir, span)
    return union_by_name(
        volumes.flag_overflow(daily_counts, span, grain).select(
            lit(grain).alias("grain"), "*"
        )
        for grain in ("week", "month")
    )


def month_split_plan(
    spark: SparkSession, data_dir: str, span: DateRange = _MID_MONTH_RANGE
) -> DataFrame:
    """Plan a monthly share-unlock load that splits overflowing months directly into days."""
    return volumes.build_split_plan(
        _unlock_day_counts(spark, data_dir, span), span, "month"
    )


def truncation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily rows in both event tables and flag days that may be truncated by the row cap."""
    daily_counts = union_dataset_reports(spark, data_dir, volumes.count_rows_by_day)
    return volumes.audit_truncation(daily_counts).withColumnRenamed("day", "event_date")


def bisect_windows(
    spark: SparkSession, data_dir: str, span: DateRange = HISTORY_RANGE
) -> DataFrame:
    """Find share-unlock windows that fit under the row cap by recursive bisection."""
    return volumes.bisect_date_range(_unlock_day_counts(spark, data_dir, span), span)


def pack_windows(
    spark: SparkSession, data_dir: str, span: DateRange = HISTORY_RANGE
) -> DataFrame:
    """Plan a reload of both event tables in as few calls as the split threshold allows."""
    return union_dataset_reports(
        spark,
        data_dir,
        lambda df, dataset: volumes.pack_days_into_windows(
            volumes.count_rows_by_day(df, dataset, span), span
        ),
    )


def late_row_reload_plan(
    spark: SparkSession, data_dir: str, span: DateRange = HISTORY_RANGE
) -> DataFrame:
    """List the windows in both event tables that have late-arriving rows."""
    return union_dataset_reports(
        spark,
        data_dir,
        lambda df, dataset: late_rows.find_windows_with_late_rows(df, dataset, span),
    )


def _unlock_day_counts(
    spark: SparkSession, data_dir: str, span: DateRange
) -> DataFrame:
    return volumes.count_rows_by_day(
        read_table(spark, data_dir, UNLOCKS.name), UNLOCKS, span
    )
