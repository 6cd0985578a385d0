"""Detect late-arriving rows: those published after their window closed, which resumed loads miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from windrow.datasets import EventDataset
from windrow.functions.dates import market_date
from windrow.functions.windows import WINDOW_BOUNDS, DateRange
from windrow.plans.volumes import filter_dated_events


def find_windows_with_late_rows(
    df: DataFrame, dataset: EventDataset, span: DateRange
) -> DataFrame:
    """Return the windows that need a forced reload, with their late-row counts.

    ``missed_keys`` counts keys that have only late rows; the other late rows are duplicates or
    corrections. ``complete_on`` is the earliest market date on which a reload returns every row.
    """
    grid = span.grid(dataset.grain)
    windowed_events = (
        filter_dated_events(df, dataset, span)
        .withColumns(grid.bounds(grid.index_of("day")))
        .withColumn("published_on", market_date("published_at"))
    )
    key_stats = windowed_events.groupBy(*dataset.key, *WINDOW_BOUNDS).agg(
        count("*").alias("row_count"),
        count_if(col("published_on") > col("window_end")).alias("late_rows"),
        F.max("published_on").alias("complete_on"),
    )
    window_stats = key_stats.groupBy(*WINDOW_BOUNDS).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("late_rows").alias("late_rows"),
        count_if(col("late_rows") == col("row_count")).alias("missed_keys"),
        F.max("complete_on").alias("complete_on"),
    )
    return window_stats.filter(col("late_rows") > 0)
