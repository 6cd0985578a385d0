"""Exact column profiles, and cheaper summary statistics of event tables for sizing loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_format,
    datediff,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    length,
    lit,
    posexplode,
    trunc,
    when,
    xxhash64,
    year,
)

from windrow.datasets import Dataset, EventDataset
from windrow.functions.dates import is_invalid_date, market_date
from windrow.functions.values import fingerprint, sum_where
from windrow.plans.volumes import filter_dated_events

# 2^14 registers: a standard error of 0.8 percent, in at most 16 kB per sketch.
_SKETCH_PRECISION = 14


def profile_columns(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute null, empty, exact distinct and invalid date counts and max length per declared field.

    A single scan builds each column's value counts; metrics are then evaluated once per distinct
    value.
    """
    column_names = [name for name in dataset.columns if name not in dataset.order]

    def cast_to_string(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0, so both count as the same value.
        is_float = dataset.type_of(name) in ("float", "double")
        return (col(name) + 0 if is_float else col(name)).cast("string")

    unpivoted = rows.select(
        posexplode(array(*map(cast_to_string, column_names))).alias(
            "column_no", "value"
        )
    )
    # Add a zero-count row per column so that an empty table still produces a profile.
    zero_counts = rows.sparkSession.range(len(column_names), numPartitions=1).select(
        col("id").cast("int").alias("column_no"), lit(0).alias("count")
    )
    value_counts = unpivoted.groupBy("column_no", "value").count()
    value_counts = value_counts.unionByName(zero_counts, allowMissingColumns=True)

    name, value = col("column_name"), col("value")
    is_string = name.isin([n for n in column_names if dataset.type_of(n) == "string"])
    is_date = name.endswith("_date")
    return (
        value_counts.withColumn("column_name", get(lit(column_names), "column_no"))
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(value.isNull(), "count").alias("null_count"),
            sum_where(value == "", "count").alias("empty_count"),
            count(value).alias("distinct_count"),
            F.max(when(is_string, length(value))).alias("max_length"),
            F.sum(
                when(is_date, is_invalid_date(value).cast("int") * col("count"))
            ).alias("invalid_dates"),
        )
    )


def estimate_distinct(
    rows: DataFrame, dataset: EventDataset, **columns: str
) -> DataFrame:
    """Count rows and estimate distinct keys and values per month, per year and overall (``all``).

    Each row is added to one monthly HyperLogLog sketch; yearly and overall estimates are unions of
    those sketches. Each keyword argument maps an additional output column to the input column whose
    distinct non-null values it estimates.
    """
    hashes = {
        "approx_keys": fingerprint(*dataset.key),
        **{
            name: when(isnotnull(column), xxhash64(column))
            for name, column in columns.items()
        },
    }
    monthly_sketches = (
        filter_dated_events(rows, dataset)
        .groupBy(trunc("day", "month").alias("month"))
        .agg(
            count("*").alias("row_count"),
            *[
                hll_sketch_agg(hashes[name], _SKETCH_PRECISION).alias(name)
                for name in hashes
            ],
        )
    )
    periods = array(
        date_format("month", "yyyyMM"), date_format("month", "yyyy"), lit("all")
    )
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in hashes],
        )
    )


def compute_publication_lags(rows: DataFrame, dataset: EventDataset) -> DataFrame:
    """Compute percentiles of the lag from event date to publication, in days, per event year.

    Lags are whole days, so the histogram size is bounded by the date range. The histogram is as
    cheap to merge as a sketch, and is exact.
    """
    lag = datediff(market_date("published_at"), "day").alias("lag")
    histogram = (
        filter_dated_events(rows, dataset)
        .groupBy(year("day").alias("event_year"), lag)
        .count()
    )
    year_window = Window.partitionBy("event_year")
    cumulative_percent = (
        F.sum("count").over(year_window.orderBy("lag"))
        * 100
        / F.sum("count").over(year_window)
    )
    return (
        histogram.withColumn("percent", cumulative_percent)
        .groupBy("event_year")
        .agg(
            F.sum("count").alias("row_count"),
            F.max("lag").alias("max_lag"),
            *[
                F.min(when(col("percent") >= p, col("lag"))).alias(f"p{p}")
                for p in (50, 90, 99)
            ],
        )
    )


def find_heavy_hitters(
    rows: DataFrame, dataset: EventDataset, column: str, min_percent: float = 2
) -> DataFrame:
    """Return the values of ``column`` that account for at least ``min_percent`` of a year's rows.

    Partial aggregation collapses the most frequent values before the shuffle, so ``approx_rows``
    can be an exact count.
    """
    dated_events = filter_dated_events(rows.filter(isnotnull(column)), dataset)
    counts = dated_events.groupBy(year("day").alias("event_year"), column).agg(
        count("*").alias("approx_rows")
    )
    yearly_totals = counts.groupBy("event_year").agg(
        F.sum("approx_rows").alias("year_rows")
    )
    return (
        counts.join(broadcast(yearly_totals), "event_year")
        .filter(col("approx_rows") * 100 >= col("year_rows") * min_percent)
        .select("event_year", column, "year_rows", "approx_rows")
    )
