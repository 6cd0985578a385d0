"""Model training and prediction jobs over the tables in a data directory.

Each job writes its predictions to ``output_dir``, which defaults to a new scratch directory.
Holdout metrics for the model and its baseline are logged and saved in the table's commit metadata.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from windrow.datasets import COMPANIES, SECURITIES
from windrow.functions.dates import utc_timestamp_lit
from windrow.functions.windows import WINDOW_BOUNDS, must_split
from windrow.models import industry, volume_forecast
from windrow.plans.manifest import TARGET_KEY
from windrow.plans.requests import preset_split_threshold
from windrow.session import materialize, new_scratch_path
from windrow.sources.tables import read_table
from windrow.storage.table import CommitMetadata, Table

_log = logging.getLogger(__name__)


def window_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Train on earlier runs, predict row counts for later windows, and flag those to pre-split."""
    observed_df = volume_forecast.filter_windows_with_row_counts(
        read_table(spark, data_dir, "load_manifest")
    )
    is_held_out = col("run_at") >= utc_timestamp_lit(held_out_from)
    train_df = observed_df.filter(~is_held_out)
    test_df = observed_df.filter(is_held_out).select(
        "entry_id", *TARGET_KEY, *WINDOW_BOUNDS, "rows_fetched"
    )
    predictions_df = volume_forecast.fit(train_df).predict(test_df)
    published_df = _publish_predictions(
        predictions_df.withColumn(
            "presplit", must_split("predicted_rows", preset_split_threshold())
        ),
        output_dir or new_scratch_path(spark, "forecast"),
        lambda staged_df: volume_forecast.mean_absolute_errors(staged_df, train_df),
    )
    actual_rows = col("rows_fetched").alias("actual_rows")
    return published_df.select("entry_id", actual_rows, "predicted_rows", "presplit")


def industry_from_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every company's industry from its description, to impute missing values."""
    profiles_df = industry.build_labelled_profiles(
        read_table(spark, data_dir, COMPANIES.name),
        read_table(spark, data_dir, SECURITIES.name),
    )
    predictions_df = industry.classify_industries(materialize(profiles_df, "profiles"))
    return _publish_predictions(
        predictions_df,
        output_dir or new_scratch_path(spark, "industry"),
        industry.accuracies,
    )


def _publish_predictions(
    predictions_df: DataFrame,
    path: str,
    evaluate: Callable[[DataFrame], CommitMetadata],
) -> DataFrame:
    table = Table(predictions_df.sparkSession, path)
    staged = table.stage(predictions_df)
    metrics = evaluate(table.read_staged(staged))
    _log.info("held-out scores of %s: %s", path, metrics)
    table.publish(staged, notes=metrics)
    return table.read()
