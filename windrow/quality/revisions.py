"""Detect revisions that keep-last deduplication would hide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct

from windrow.datasets import UNLOCKS
from windrow.operators.skew import scan_groups

_SALT_BUCKETS_PER_HOT_KEY = 10_000


def find_revisions(unlocks: DataFrame) -> DataFrame:
    """Return each version of an unlock whose amounts differ from the previous version's."""
    row_seq = col("row_seq").cast("double")
    seq_bounds = unlocks.agg(
        struct(F.min(row_seq).alias("low"), F.max(row_seq).alias("high"))
    )
    min_seq = seq_bounds.scalar()["low"]
    max_seq = seq_bounds.scalar()["high"]
    amount_columns = ("float_share", "float_ratio")
    versions = scan_groups(
        unlocks,
        UNLOCKS.key,
        "row_seq",
        slice_by=floor(
            (row_seq - min_seq) / (max_seq - min_seq + 1) * _SALT_BUCKETS_PER_HOT_KEY
        ),
        carry=[*amount_columns, "published_at"],
    )
    previous = col("previous")
    same_share, same_ratio = (
        col(name).eqNullSafe(previous[name]) for name in amount_columns
    )
    return versions.filter(previous.isNotNull() & ~(same_share & same_ratio)).select(
        "row_seq",
        previous["row_seq"].alias("previous_row_seq"),
        col("running").alias("version_no"),
        "ts_code",
        previous["float_share"].alias("old_share"),
        col("float_share").alias("new_share"),
        previous["float_ratio"].alias("old_ratio"),
        col("float_ratio").alias("new_ratio"),
        (col("published_at") < previous["published_at"]).alias("published_earlier"),
    )
