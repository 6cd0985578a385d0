"""Detect stored windows with abnormally low row counts, which reruns would otherwise skip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide

from windrow.functions.dates import day_count
from windrow.functions.windows import WINDOW_BOUNDS, is_ordered_window
from windrow.operators.dedup import keep_last
from windrow.operators.median import exact_medians
from windrow.operators.skew import salted_join
from windrow.plans.manifest import LOADED, TARGET_KEY, has_status

# Floating-point division can put a rate that equals the threshold slightly below it.
_FLOAT_TOLERANCE = 1e-12


def find_low_volume_windows(
    manifest: DataFrame, share_of_median: float = 0.1
) -> DataFrame:
    """Return windows whose latest load is below a fraction of the store's median rows per day."""
    loaded_df = manifest.filter(has_status(LOADED))
    latest_df = keep_last(
        loaded_df, [*TARGET_KEY, *WINDOW_BOUNDS], ["run_seq", "entry_id"]
    )
    rates_df = latest_df.filter(isnotnull("rows_fetched") & is_ordered_window()).select(
        "entry_id",
        *TARGET_KEY,
        *WINDOW_BOUNDS,
        try_divide("rows_fetched", day_count(*WINDOW_BOUNDS)).alias("rows_per_day"),
    )
    medians_df = exact_medians(rates_df, TARGET_KEY, "rows_per_day").toDF(
        *TARGET_KEY, "median_per_day"
    )
    joined_df = salted_join(
        rates_df, medians_df, TARGET_KEY, spread_by=["entry_id"], counted_on=manifest
    )
    threshold = col("median_per_day") * share_of_median
    is_low_volume = (
        col("rows_per_day") < threshold - F.abs(threshold) * _FLOAT_TOLERANCE
    )
    return joined_df.filter(is_low_volume).select(*rates_df.columns, "median_per_day")
