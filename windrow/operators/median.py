"""Exact medians computed without shuffling all of a group's values to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, floor

# Bins are about 0.4% wide, so the full range of doubles fits in fewer than 400,000 bins.
_BINS_PER_UNIT = 256


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``median`` of each group's finite values, averaging the middle two for even counts.

    A log-scale histogram locates the one or two bins containing the middle values, and only the
    distinct values in those bins are sorted. Groups with a null in their key are excluded.
    """
    counts_df = df.groupBy(*group_cols, value_col).count()
    counts_df = counts_df.withColumn("bin", floor(asinh(value_col) * _BINS_PER_UNIT))

    group_window = Window.partitionBy(*group_cols)
    median_bins_df = (
        counts_df.groupBy(*group_cols, "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("total", F.sum("count").over(group_window))
        .withColumn(
            "below", F.sum("count").over(group_window.orderBy("bin")) - col("count")
        )
        .filter(_contains_median())
        .drop("count")
    )

    bin_window = Window.partitionBy(*group_cols, "bin").orderBy(value_col)
    return (
        counts_df.join(median_bins_df, [*group_cols, "bin"])
        .withColumn(
            "below", col("below") + F.sum("count").over(bin_window) - col("count")
        )
        .filter(_contains_median())
        .groupBy(*group_cols)
        .agg(avg(value_col).alias("median"))
    )


def _contains_median() -> Column:
    """Check whether ranks ``below + 1`` through ``below + count`` include a middle value."""
    return col("total").between(col("below") * 2, (col("below") + col("count")) * 2)
