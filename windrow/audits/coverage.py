"""Audit a store's date coverage for gaps, overlaps and failed windows not yet reloaded.

Manifest entries whose start date is after their end date cover no days and are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    isnotnull,
    least,
    lit,
    when,
)

from windrow.functions.dates import day_count
from windrow.functions.windows import WINDOW_BOUNDS, is_ordered_window
from windrow.operators.intervals import day_block_id, explode_blocks
from windrow.plans.manifest import (
    FAILED,
    LOADED,
    TARGET_KEY,
    has_status,
    get_stored_windows,
)


def find_gaps(manifest: DataFrame) -> DataFrame:
    """Return the date gaps between loaded windows, flagging those that overlap a failed window.

    Entries are first aggregated to one row per start date. A gap ends wherever a loaded window
    starts more than one day after the latest end date of all earlier loaded windows.
    """
    preceding_window = (
        Window.partitionBy(*TARGET_KEY)
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def max_window_end(status: str) -> Column:
        return F.max(when(has_status(status), col("window_end"))).alias(f"{status}_end")

    candidates_df = (
        manifest.filter(has_status(LOADED, FAILED) & is_ordered_window())
        .groupBy(*TARGET_KEY, "window_start")
        .agg(max_window_end(LOADED), max_window_end(FAILED))
        .withColumns(
            {
                "gap_start": date_add(F.max("loaded_end").over(preceding_window), 1),
                "gap_end": date_sub("window_start", 1),
                "failed_reach": F.max("failed_end").over(preceding_window),
            }
        )
    )
    gaps_df = candidates_df.filter(
        isnotnull("loaded_end") & (col("gap_start") <= col("gap_end"))
    )
    return gaps_df.select(
        *TARGET_KEY,
        "gap_start",
        "gap_end",
        day_count("gap_start", "gap_end").alias("gap_days"),
        coalesce(col("failed_reach") >= col("gap_start"), lit(False)).alias(
            "has_failure"
        ),
    )


def find_overlaps(manifest: DataFrame) -> DataFrame:
    """Return overlapping stored window pairs, flagging where consolidation prefers the older load.

    The window that takes precedence (the winner) always starts inside the other (the loser). The
    range join therefore only needs the day block containing the winner's start date, so its cost
    scales with the number of overlaps rather than quadratically with the number of windows.
    """
    stored_df = get_stored_windows(manifest.filter(is_ordered_window()))
    losers_df = stored_df.toDF(*TARGET_KEY, "loser_start", "loser_end", "loser_run")
    winners_df = stored_df.toDF(*TARGET_KEY, "winner_start", "winner_end", "winner_run")
    candidates_df = explode_blocks(losers_df, "loser_start", "loser_end").join(
        winners_df.withColumn("block", day_block_id("winner_start")),
        [*TARGET_KEY, "block"],
    )
    winner_start = col("winner_start")
    has_precedence = array(winner_start, "winner_end") > array(
        "loser_start", "loser_end"
    )
    return candidates_df.filter(
        has_precedence & (winner_start <= col("loser_end"))
    ).select(
        *TARGET_KEY,
        "loser_start",
        "loser_end",
        "winner_start",
        "winner_end",
        day_count(winner_start, least("winner_end", "loser_end")).alias("overlap_days"),
        (col("winner_run") < col("loser_run")).alias("stale_wins"),
    )


def find_failure_backlog(manifest: DataFrame) -> DataFrame:
    """Return every failed window, with ``open_days`` counting the days no later run has loaded.

    Days are encoded as one bitmask per block. Loaded windows are aggregated to one row per
    distinct mask (at most 528 per block) before being joined to the failed windows.
    """
    entries_df = manifest.filter(is_ordered_window())
    failed_df = (
        entries_df.filter(has_status(FAILED))
        .groupBy(*TARGET_KEY, *WINDOW_BOUNDS)
        .agg(count("*").alias("failure_count"), F.max("run_seq").alias("last_run_seq"))
    )
    loaded_masks_df = (
        explode_blocks(entries_df.filter(has_status(LOADED)), *WINDOW_BOUNDS)
        .groupBy(*TARGET_KEY, "block", col("mask").alias("loaded_mask"))
        .agg(F.max("run_seq").alias("run_seq"))
    )
    is_later_run = col("run_seq") > col("last_run_seq")
    reloaded_mask = when(is_later_run, col("loaded_mask")).otherwise(0)
    blocks_df = (
        explode_blocks(failed_df, *WINDOW_BOUNDS)
        .join(loaded_masks_df, [*TARGET_KEY, "block"], "left")
        .groupBy(*failed_df.columns, "block", "mask")
        .agg(bit_or(reloaded_mask).alias("repaired"))
    )
    open_days = bit_count(col("mask").bitwiseAND(bitwise_not("repaired")))
    return blocks_df.groupBy(*failed_df.columns).agg(
        F.sum(open_days).cast("int").alias("open_days")
    )
