"""As-of join: match each fact to the record version that was current on its date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, max_by, struct

from windrow.operators.skew import salted_join


def asof_join(
    facts_df: DataFrame,
    versions_df: DataFrame,
    key_cols: Sequence[str],
    *,
    day: str,
    valid_from: str,
    order: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Join each fact to the latest version of its key dated on or before its ``day``.

    Unmatched facts and facts with a null key get nulls. Versions are forward-filled by date and
    resolved once per key and day, so each fact joins to at most one version.

    Args:
        facts_df: Scanned more than once, so it should be materialized.
        valid_from: The effective date column of ``versions_df``.
        order: Tie-breaker columns for versions with the same date; the greatest is kept.
        spread_by: Columns of ``facts_df`` used to salt a hot key and day across tasks.
    """
    join_keys = [*key_cols, day]
    fact_keys_df = facts_df.select(*join_keys)
    value_cols = [
        name for name in versions_df.columns if name not in (*key_cols, *order)
    ]
    timeline_df = versions_df.select(
        *key_cols,
        col(valid_from).alias(day),
        struct(*value_cols).alias("_version"),
        struct(*order).alias("_order"),
    ).unionByName(
        fact_keys_df.withColumn("_asked", lit(True)), allowMissingColumns=True
    )
    daily_df = timeline_df.groupBy(*join_keys).agg(
        max_by("_version", "_order").alias("_version"), F.max("_asked").alias("_asked")
    )
    current_version = last("_version", ignorenulls=True).over(
        Window.partitionBy(*key_cols).orderBy(day)
    )
    lookup_df = (
        daily_df.withColumn("_version", current_version)
        .filter("_asked")
        .select(*join_keys, "_version.*")
    )
    joined_df = salted_join(facts_df, lookup_df, join_keys, "left", spread_by=spread_by)
    return joined_df.select(*facts_df.columns, *value_cols)
