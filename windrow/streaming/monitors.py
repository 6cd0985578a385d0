"""Streaming monitors for window overflow, load progress, large unlocks and source call health."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    window,
)

from windrow.curation.merge import monthly_table, with_event_month
from windrow.datasets import UNLOCKS, EventDataset
from windrow.functions.dates import day_count
from windrow.functions.windows import WINDOW_BOUNDS, is_ordered_window, must_split
from windrow.marts.securities import get_latest_per_code
from windrow.operators.dedup import keep_last
from windrow.operators.intervals import merge_spans
from windrow.operators.skew import salted_join
from windrow.plans.manifest import LOADED, TARGET_KEY, has_status
from windrow.plans.volumes import filter_dated_events
from windrow.storage.table import Table
from windrow.storage.upsert import COMPACT_EVERY, Merge, month_partition, rows_beside
from windrow.streaming.runner import RunningStream, Sink, start


def count_weekly_events(
    events: DataFrame,
    dataset: EventDataset,
    anchor: date,
    output_dir: str,
    interval: str | None = None,
) -> RunningStream:
    """Count events in weekly windows aligned to ``anchor`` and flag the windows that overflow.

    The aggregation state is only one row per week, so no watermark is needed.
    """
    week_start = date_sub("day", pmod(datediff("day", lit(anchor)), lit(7)))
    weekly_counts = (
        filter_dated_events(events, dataset)
        .groupBy(week_start.alias("window_start"))
        .agg(
            count("*").alias("row_count"),
            F.max("published_at").alias("last_published_at"),
        )
        .withColumn("window_end", date_add("window_start", 6))
        .withColumn("overflow", must_split("row_count", dataset.split_threshold))
        .select(*WINDOW_BOUNDS, "row_count", "overflow", "last_published_at")
    )
    # Update mode emits only the changed weeks. Counts only increase, so the highest is the latest.
    sink = Sink(
        Table(events.sparkSession, f"{output_dir}/weeks"),
        merge=Merge(
            WINDOW_BOUNDS, lambda df: keep_last(df, WINDOW_BOUNDS, ["row_count"])
        ),
        compact_every=1,
    )
    return start(weekly_counts, [sink], output_dir, interval, output_mode="update")


def track_progress(
    manifest: DataFrame,
    output_dir: str,
    interval: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> RunningStream:
    """Track each store's covered days and ``complete_through`` date from manifest entries.

    Each row stores its disjoint date ranges in ``spans`` (at most one per two calendar days), so
    that a late-arriving entry can fill a gap.
    """

    def merge_coverage(df: DataFrame) -> DataFrame:
        exploded = df.select(*TARGET_KEY, inline("spans"))
        spans = merge_spans(exploded, TARGET_KEY, *WINDOW_BOUNDS).toDF(
            *TARGET_KEY, *WINDOW_BOUNDS
        )
        return spans.groupBy(*TARGET_KEY).agg(
            F.min("window_start").alias("first_day"),
            F.max("window_end").alias("last_day"),
            F.min("window_end").alias("complete_through"),
            F.sum(day_count(*WINDOW_BOUNDS)).cast("int").alias("covered_days"),
            collect_list(struct(*WINDOW_BOUNDS)).alias("spans"),
        )

    spans = array(struct(*WINDOW_BOUNDS)).alias("spans")
    loaded_df = manifest.filter(has_status(LOADED) & is_ordered_window()).select(
        *TARGET_KEY, spans
    )
    table = Table(manifest.sparkSession, f"{output_dir}/progress")
    sink = Sink(
        table, merge=Merge(TARGET_KEY, merge_coverage), compact_every=compact_every
    )
    return start(loaded_df, [sink], output_dir, interval)


def alert_on_large_unlocks(
    unlocks: DataFrame,
    securities: DataFrame,
    output_dir: str,
    interval: str | None = None,
    min_percent: float = 5,
) -> RunningStream:
    """Append one alert per unlock that releases at least ``min_percent`` of a company's shares."""
    alerts_table = monthly_table(unlocks.sparkSession, f"{output_dir}/alerts")
    security_lookup = get_latest_per_code(securities, "name", "industry")

    def build_new_alerts(batch_df: DataFrame) -> DataFrame:
        new_unlocks = _filter_new_keys(
            with_event_month(batch_df.distinct(), UNLOCKS), alerts_table, UNLOCKS.key
        )
        return salted_join(
            new_unlocks,
            security_lookup,
            ["ts_code"],
            "left",
            spread_by=UNLOCKS.key,
            counted_on=batch_df,
        )

    large_unlocks = filter_dated_events(
        unlocks.filter(col("float_ratio").between(min_percent, 100)), UNLOCKS
    )
    return start(
        large_unlocks.select(*UNLOCKS.key),
        [Sink(alerts_table, build_new_alerts)],
        output_dir,
        interval,
    )


def monitor_calls(
    call_log: DataFrame, output_dir: str, interval: str | None = None
) -> RunningStream:
    """Track failure rate and peak latency per store in five-minute windows with a one-minute slide.

    The ``calls`` table stores processed call IDs for deduplication. It is written after
    ``windows``, so a batch replayed between the two writes finds the same new calls as before.
    """
    spark = call_log.sparkSession
    windows_table = Table(spark, f"{output_dir}/windows", partition_by=["month"])
    calls_table = Table(spark, f"{output_dir}/calls", partition_by=["month"])

    def filter_new_calls(batch_df: DataFrame) -> DataFrame:
        return _filter_new_keys(batch_df.distinct(), calls_table, ["call_id"])

    def assign_windows(batch_df: DataFrame) -> DataFrame:
        windowed_df = batch_df.withColumn(
            "window", window("started_at", "5 minutes", "1 minute")
        )
        return windowed_df.select(
            "store_id",
            col("window.start").alias("window_start"),
            month_partition(col("window.start").cast("date")).alias("month"),
            lit(1).alias("call_count"),
            col("failed").cast("int").alias("failed_calls"),
            col("latency_ms").alias("max_latency_ms"),
        )

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy("store_id", "window_start", "month").agg(
            F.sum("call_count").alias("call_count"),
            F.sum("failed_calls").alias("failed_calls"),
            (F.sum("failed_calls") / F.sum("call_count")).alias("failure_rate"),
            F.max("max_latency_ms").alias("max_latency_ms"),
        )

    calls = call_log.select(
        *("call_id", "store_id", "started_at", "latency_ms"),
        isnotnull("error").alias("failed"),
        month_partition(col("started_at").cast("date")).alias("month"),
    )
    sinks = [
        Sink(
            windows_table,
            assign_windows,
            Merge(["store_id", "window_start"], aggregate_metrics),
        ),
        Sink(calls_table, lambda batch_df: batch_df.select("call_id", "month")),
    ]
    stream = start(calls, sinks, output_dir, interval, prepare=filter_new_calls)
    return RunningStream(stream.query, windows_table.read)


def _filter_new_keys(
    batch_df: DataFrame, table: Table, key_cols: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not yet in the table, using a null-safe anti join."""
    if not table.exists():
        return batch_df
    existing_keys = rows_beside(table, batch_df).select(struct(*key_cols).alias("_key"))
    return (
        batch_df.withColumn("_key", struct(*key_cols))
        .join(existing_keys, "_key", "left_anti")
        .drop("_key")
    )
