"""Audit API calls against the retry and rate limit policy, counting each ``call_id`` once."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    when,
)

from windrow.functions.dates import utc_timestamp_lit
from windrow.functions.values import sum_where
from windrow.sources.calls import CallPolicy

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND


def audit_retries(
    call_log: DataFrame, manifest: DataFrame, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Summarize recovered and exhausted requests and expected backoff per store and dataset."""
    calls_df = call_log.select(
        "call_id", "store_id", "entry_id", "attempt", isnotnull("error").alias("failed")
    ).distinct()
    backoff = get(
        lit(policy.waits).cast("array<double>"), greatest("attempt", lit(0)) - 1
    )
    requests_df = calls_df.groupBy("store_id", "entry_id").agg(
        count("*").alias("calls"),
        count_if("failed").alias("failures"),
        F.max("attempt").alias("last_attempt"),
        sum_where(col("failed"), backoff).alias("waited"),
    )
    succeeded = col("failures") < col("calls")
    return (
        requests_df.join(manifest.select("entry_id", "dataset"), "entry_id", "left")
        .groupBy("store_id", "dataset")
        .agg(
            count("*").alias("request_count"),
            F.sum("calls").alias("call_count"),
            F.sum("failures").alias("failed_calls"),
            count_if(succeeded & (col("failures") > 0)).alias("recovered"),
            count_if(~succeeded & (col("last_attempt") >= policy.attempts)).alias(
                "exhausted"
            ),
            ceil(F.sum("waited")).alias("backoff_seconds"),
        )
    )


def audit_rate_limit(
    call_log: DataFrame, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Return each store's minimum-interval violations and peak calls per rolling 60 seconds.

    Uses a sweep line in which each call emits a start event and an expiry event one minute later.
    The expiries in a clock minute are exactly the previous minute's starts, so each (store, minute)
    partition is processed independently, without a join. Events are pre-aggregated by timestamp
    to bound the partition size.
    """
    calls_df = call_log.select("call_id", "store_id", "started_at").distinct()
    events_df = (
        calls_df.withColumn("delay", explode(array(lit(0), lit(_MICROS_PER_MINUTE))))
        .groupBy(
            "store_id", (_to_epoch_micros("started_at") + col("delay")).alias("time")
        )
        .agg(
            count_if(col("delay") == 0).alias("starts"),
            count_if(col("delay") > 0).alias("expiries"),
        )
    )
    time = col("time")
    starts = col("starts")
    expiries = col("expiries")
    running_window = Window.partitionBy("store_id", "minute").orderBy("time")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    rolling_df = events_df.withColumn(
        "minute", time - pmod(time, lit(_MICROS_PER_MINUTE))
    ).withColumns(
        {
            "in_span": F.sum(expiries).over(full_window)
            + F.sum(starts - expiries).over(running_window),
            "previous_start": coalesce(
                F.max(when(starts > 0, time)).over(preceding_window),
                F.max(when(expiries > 0, time - _MICROS_PER_MINUTE)).over(full_window),
            ),
        }
    )

    # Calls sharing a timestamp all count as early, except the first if the interval has elapsed.
    is_early = time - col("previous_start") < round(
        policy.interval * _MICROS_PER_SECOND
    )
    early_count = when(is_early, starts).otherwise(starts - 1)
    is_rate_limited = lit(policy.interval > 0)
    return (
        rolling_df.filter(starts > 0)
        .groupBy("store_id")
        .agg(
            F.sum(starts).alias("call_count"),
            sum_where(is_rate_limited, early_count).alias("early_calls"),
            F.max("in_span").alias("peak_per_minute"),
        )
        .withColumn(
            "over_budget",
            is_rate_limited & (col("peak_per_minute") > policy.calls_per_minute),
        )
    )


def _to_epoch_micros(timestamp_col: str) -> Column:
    """Convert a UTC timestamp to epoch microseconds, independent of the session time zone."""
    seconds = (col(timestamp_col) - utc_timestamp_lit(datetime(1970, 1, 1))).cast(
        "decimal(18, 6)"
    )
    return (seconds * _MICROS_PER_SECOND).cast("bigint")
