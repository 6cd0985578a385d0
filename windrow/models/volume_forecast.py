"""Predict a window's row count before it is fetched.

Log rows per day are modelled as a store-level baseline plus the dataset's monthly seasonality and
yearly growth. Levels and seasonal effects are medians, which suit absolute error and are robust to
responses that were incorrectly empty or truncated at the row cap. The model is a pair of tables
fitted by aggregation, so it scales with the number of stores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    exp,
    greatest,
    least,
    lit,
    log,
    month,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    shiftright,
    unix_date,
    zeroifnull,
)

from windrow.datasets import ROW_CAP
from windrow.functions.dates import day_count
from windrow.functions.windows import WINDOW_BOUNDS, is_ordered_window
from windrow.operators.skew import salted_join
from windrow.plans.manifest import LOADED, SPLIT, TARGET_KEY, has_status
from windrow.session import materialize


@dataclass(frozen=True)
class VolumeModel:
    """Fitted ``levels`` per store and dataset, ``seasons`` per dataset and month, and dataset defaults."""

    levels: DataFrame
    seasons: DataFrame
    datasets: DataFrame

    def predict(self, windows_df: DataFrame, row_cap: float = ROW_CAP) -> DataFrame:
        """Add ``predicted_rows``, using only the store, dataset and window bounds.

        An unseen store falls back to its dataset's median level, and an unseen dataset predicts 0.
        Predictions are capped at the greater of ``row_cap`` and the dataset's largest response so far.
        """
        features_df = _with_calendar_features(windows_df)
        joined_df = (
            salted_join(
                features_df,
                self.levels,
                TARGET_KEY,
                "left",
                spread_by=windows_df.columns,
            )
            .join(self.seasons, ["dataset", "month"], "left")
            .join(self.datasets, "dataset", "left")
        )
        raw_prediction = (
            exp(coalesce("level", "typical_level") + _time_effect())
            * day_count(*WINDOW_BOUNDS)
            - 1
        )
        prediction = least(
            greatest(raw_prediction, lit(0.0)), greatest("most_rows", lit(row_cap))
        )
        return joined_df.select(*windows_df.columns, prediction.alias("predicted_rows"))


def filter_windows_with_row_counts(manifest_df: DataFrame) -> DataFrame:
    """Return the manifest entries that record how many rows a request returned."""
    return manifest_df.filter(
        has_status(LOADED, SPLIT) & (col("rows_fetched") >= 0) & is_ordered_window()
    )


def fit(
    train_df: DataFrame, max_residual: float = 1.5, max_growth: float = 0.5
) -> VolumeModel:
    """Fit initial levels, then seasonality and growth, then final levels.

    Args:
        train_df: Output of :func:`filter_windows_with_row_counts`.
        max_residual: Clipping threshold for the difference between a window's log rate and its
            store's level when fitting seasonality and growth. Infinity disables clipping.
        max_growth: Maximum absolute yearly change in the log rate to extrapolate.
    """
    log_rate = log((col("rows_fetched") + 1.0) / day_count(*WINDOW_BOUNDS))
    observed_df = _with_calendar_features(train_df).withColumn("log_rate", log_rate)
    initial_levels_df = observed_df.groupBy(*TARGET_KEY).agg(
        _median(col("log_rate")).alias("level"), avg("years").alias("mean_years")
    )

    residual = _clamp(col("log_rate") - col("level"), max_residual)
    centered_years = col("years") - col("mean_years")
    monthly_stats_df = (
        salted_join(observed_df, initial_levels_df, TARGET_KEY, spread_by=["entry_id"])
        .groupBy("dataset", "month")
        .agg(
            _median(residual).alias("residual"),
            avg(centered_years).alias("elapsed"),
            regr_sxy(residual, centered_years).alias("sxy"),
            regr_sxx(residual, centered_years).alias("sxx"),
        )
    )
    # Estimate growth within each month of the year to avoid confounding it with seasonality. The
    # +1 is a ridge penalty that shrinks the slope toward zero when the history is too short.
    dataset_window = Window.partitionBy("dataset")
    slope = F.sum("sxy").over(dataset_window) / (F.sum("sxx").over(dataset_window) + 1)
    effects_df = monthly_stats_df.withColumn("growth", _clamp(slope, max_growth))
    seasonal_effect = col("residual") - col("growth") * col("elapsed")
    effects_df = materialize(
        effects_df.select(
            "dataset", "month", "growth", seasonal_effect.alias("season")
        ),
        "seasons",
    )

    levels_df = (
        observed_df.join(effects_df, ["dataset", "month"])
        .groupBy(*TARGET_KEY, "growth")
        .agg(
            _median(col("log_rate") - _time_effect()).alias("level"),
            F.max("rows_fetched").alias("most_rows"),
        )
    )
    levels_df = materialize(levels_df, "levels")
    dataset_defaults_df = levels_df.groupBy("dataset", "growth").agg(
        _median(col("level")).alias("typical_level"),
        F.max("most_rows").alias("most_rows"),
    )
    return VolumeModel(
        levels_df.select(*TARGET_KEY, "level"),
        effects_df.drop("growth"),
        materialize(dataset_defaults_df, "datasets"),
    )


def mean_absolute_errors(
    predictions_df: DataFrame, train_df: DataFrame
) -> dict[str, float | None]:
    """Return the MAE of ``predicted_rows`` and of a baseline using each dataset's mean rows per day."""
    num_days = day_count(*WINDOW_BOUNDS)
    daily_rate = F.sum(col("rows_fetched").cast("double")) / F.sum(num_days)
    rates_df = train_df.groupBy("dataset").agg(daily_rate.alias("rate"))
    errors_df = predictions_df.join(rates_df, "dataset", "left").agg(
        avg(F.abs(col("rows_fetched") - col("predicted_rows"))).alias("model_error"),
        avg(F.abs(col("rows_fetched") - zeroifnull("rate") * num_days)).alias(
            "baseline_error"
        ),
    )
    return errors_df.first().asDict()


def _with_calendar_features(windows_df: DataFrame) -> DataFrame:
    midpoint = date_add("window_start", shiftright(day_count(*WINDOW_BOUNDS), 1))
    return windows_df.withColumns(
        {"month": month(midpoint), "years": unix_date(midpoint) / 365.25}
    )


def _time_effect() -> Column:
    return zeroifnull("season") + col("growth") * col("years")


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5)


def _clamp(value: Column, limit: float) -> Column:
    return least(greatest(value, lit(-limit)), lit(limit))
