"""Restricted-share unlock marts, aggregated by date, security and holder.

Sums of shares and ratios include only finite, positive values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    trunc,
    unix_date,
)

from windrow.curation.repeats import dedup_keep_last
from windrow.datasets import UNLOCKS
from windrow.functions.dates import market_date, filter_valid_dates
from windrow.functions.values import is_positive, sum_positive
from windrow.marts.securities import get_latest_industries
from windrow.operators.asof import asof_join
from windrow.session import materialize


def get_dated_unlocks(feed_df: DataFrame) -> DataFrame:
    """Return the latest row of each unlock with a valid ``float_date``, parsed as a date."""
    return dedup_keep_last(
        filter_valid_dates(feed_df, "float_date", "float_date"), UNLOCKS
    )


def aggregate_daily_unlocks(feed_df: DataFrame) -> DataFrame:
    """Aggregate ``unlock_count``, ``shares`` and ``ratio`` per security and day.

    Downstream window partitions hold at most one row per calendar day, even for a skewed security.
    """
    unlocks_df = get_dated_unlocks(feed_df.filter(isnotnull("ts_code")))
    return unlocks_df.groupBy("ts_code", "float_date").agg(
        count("*").alias("unlock_count"),
        sum_positive("float_share").alias("shares"),
        sum_positive("float_ratio").alias("ratio"),
    )


def with_security_details_as_of(
    feed_df: DataFrame, securities_df: DataFrame
) -> DataFrame:
    """Join each unlock to its security's name, industry and status as of the unlock date."""
    details_df = securities_df.select(
        "ts_code",
        market_date("pulled_at").alias("snapshot_date"),
        *("name", "industry", "list_status", "pulled_at", "row_seq"),
    )
    return asof_join(
        materialize(
            get_dated_unlocks(feed_df).select("row_seq", "ts_code", "float_date"),
            "unlock-days",
        ),
        details_df,
        ["ts_code"],
        day="float_date",
        valid_from="snapshot_date",
        order=["pulled_at", "row_seq"],
        spread_by=["row_seq"],
    )


def rollup_monthly_totals(feed_df: DataFrame, securities_df: DataFrame) -> DataFrame:
    """Roll up unlocks, securities and shares by ``level``: month and industry, month, grand total."""
    per_security_df = (
        get_dated_unlocks(feed_df)
        .groupBy("ts_code", trunc("float_date", "month").alias("month_start"))
        .agg(
            count("*").alias("unlock_count"),
            sum_positive("float_share").alias("shares"),
        )
    )
    level = get(lit(["industry", "month", "total"]), bit_count(grouping_id()))
    return (
        per_security_df.join(get_latest_industries(securities_df), "ts_code", "left")
        .rollup("month_start", "industry")
        .agg(
            level.alias("level"),
            F.sum("unlock_count").alias("unlock_count"),
            count_distinct("ts_code").alias("security_count"),
            F.sum("shares").alias("shares"),
        )
        .select(
            "level",
            "month_start",
            "industry",
            "unlock_count",
            "security_count",
            "shares",
        )
    )


def compute_thirty_day_pressure(feed_df: DataFrame) -> DataFrame:
    """Sum shares and ratios per security over each unlock date and the following 29 days."""
    forward_window = (
        Window.partitionBy("ts_code")
        .orderBy(unix_date("float_date"))
        .rangeBetween(0, 29)
    )
    return aggregate_daily_unlocks(feed_df).select(
        "ts_code",
        "float_date",
        "unlock_count",
        col("shares").alias("day_shares"),
        F.sum("shares").over(forward_window).alias("shares_30d"),
        F.sum("ratio").over(forward_window).alias("ratio_30d"),
    )


def rank_top_holders(feed_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each security's top holders by unlocked shares, with their ``fraction`` of its total.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``top_n``
    holders per security, even for a security with very many holders.
    """
    valid_df = feed_df.filter(isnotnull("ts_code") & (col("holder_name") != ""))
    unlocks_df = dedup_keep_last(valid_df, UNLOCKS).filter(is_positive("float_share"))
    holders_df = unlocks_df.groupBy("ts_code", "holder_name").agg(
        F.sum("float_share").alias("shares"), count("*").alias("unlock_count")
    )
    totals_df = unlocks_df.groupBy("ts_code").agg(
        F.sum("float_share").alias("all_shares")
    )
    rank_window = Window.partitionBy("ts_code").orderBy(desc("shares"), "holder_name")
    return (
        holders_df.withColumn("holder_rank", row_number().over(rank_window))
        .filter(col("holder_rank") <= top_n)
        .join(totals_df, "ts_code")
        .withColumn("fraction", col("shares") / col("all_shares"))
        .select(
            "ts_code",
            "holder_rank",
            "holder_name",
            "shares",
            "unlock_count",
            "fraction",
        )
    )
