"""Expand date ranges into windows, and windows into days."""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, when

from windrow.functions.windows import (
    WINDOW_BOUNDS,
    WINDOW_LABEL,
    DateRange,
    WindowGrid,
    is_ordered_window,
)
from windrow.operators.intervals import explode_days


def explode_windows(ranges: DataFrame, grid: WindowGrid) -> DataFrame:
    """Explode each range into one row per window, with its bounds and 1-based ``window_no``."""
    window_numbers = when(grid.start <= grid.end, sequence(lit(1), grid.size()))
    exploded = ranges.withColumn("window_no", explode(window_numbers))
    return exploded.withColumns(grid.bounds(col("window_no") - 1))


def tile(spark: SparkSession, span: DateRange, grain: str) -> DataFrame:
    """Return the bounds of the contiguous, non-overlapping windows that cover a date range."""
    bounds = span.grid(grain).bounds(col("id").cast("int"))
    candidate_indices = spark.range(span.days, numPartitions=1)
    return (
        candidate_indices.withColumns(bounds)
        .filter(is_ordered_window())
        .select(*WINDOW_BOUNDS)
    )


def create_labelled_windows(
    spark: SparkSession, windows: Collection[DateRange]
) -> DataFrame:
    """Create a DataFrame with the bounds and label of each given window."""
    columns = {
        "window_start": pa.array([window.start for window in windows], pa.date32()),
        "window_end": pa.array([window.end for window in windows], pa.date32()),
        WINDOW_LABEL: pa.array([window.label for window in windows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def split_into_days(windows: DataFrame) -> DataFrame:
    """Split each window into one-day windows, keeping the parent window's bounds."""
    return explode_days(windows, *WINDOW_BOUNDS).select(
        *[col("day").alias(bound) for bound in WINDOW_BOUNDS],
        col("window_start").alias("parent_start"),
        col("window_end").alias("parent_end"),
    )
