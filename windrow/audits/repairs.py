"""Generate load requests that repair the problems found by the audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, when

from windrow.audits.coverage import find_gaps
from windrow.audits.thin_windows import find_low_volume_windows
from windrow.functions.dates import day_count, format_yyyymmdd
from windrow.functions.windows import WINDOW_BOUNDS
from windrow.operators.skew import salted_join
from windrow.plans.manifest import TARGET_KEY


def plan_repairs(manifest: DataFrame) -> DataFrame:
    """Return a load request, ready to enqueue, for each gap and low-volume window.

    Each request includes a ``reason``. Gaps use the dataset's default grain. A low-volume window
    is already stored, so overwriting it requires ``force`` and a grain that reproduces its bounds.

    ``submitted_at`` is the time of the store's latest run and ``request_id`` is a hash of the
    request's contents, so planning again before another run produces identical requests.
    """
    gaps_df = find_gaps(manifest).select(
        *TARGET_KEY,
        lit("gap").alias("reason"),
        format_yyyymmdd("gap_start").alias("start_date"),
        format_yyyymmdd("gap_end").alias("end_date"),
        lit(None).cast("string").alias("grain"),
        lit(False).alias("force"),
    )
    low_volume_df = find_low_volume_windows(manifest).select(
        *TARGET_KEY,
        lit("thin_window").alias("reason"),
        format_yyyymmdd("window_start").alias("start_date"),
        format_yyyymmdd("window_end").alias("end_date"),
        when(day_count(*WINDOW_BOUNDS) <= 7, "week").otherwise("month").alias("grain"),
        lit(True).alias("force"),
    )
    latest_runs_df = manifest.groupBy(*TARGET_KEY).agg(
        F.max("run_at").alias("submitted_at")
    )
    hash_cols = [
        *TARGET_KEY,
        "reason",
        "start_date",
        "end_date",
        col("submitted_at").cast("string"),
    ]
    request_id = conv(md5(concat_ws("|", *hash_cols)).substr(1, 15), 16, 10).cast(
        "bigint"
    )
    repairs_df = gaps_df.unionByName(low_volume_df)
    requests_df = salted_join(
        repairs_df,
        latest_runs_df,
        TARGET_KEY,
        spread_by=["start_date"],
        counted_on=manifest,
    )
    return requests_df.select(
        request_id.alias("request_id"),
        *(*TARGET_KEY, "start_date", "end_date"),
        lit(None).cast("int").alias("years"),
        "grain",
        lit(False).alias("resume"),
        *("force", "submitted_at", "reason"),
    )
