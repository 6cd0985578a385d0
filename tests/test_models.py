"""Check that the models outperform their baselines on holdout data without target leakage."""

from __future__ import annotations

import collections
import math
import statistics
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.helpers import make_arrow_table, make_df, read_table_as_dicts, collect_tuples
from windrow.models import industry, volume_forecast
from windrow.models.jobs import industry_from_profile, window_volume_forecast
from windrow.plans.manifest import MANIFEST_SCHEMA
from windrow.storage.table import Table

_HOLDOUT_START = datetime(2024, 1, 1)


def _count_window_days(entry):
    return (entry["window_end"] - entry["window_start"]).days + 1


def _split_train_holdout(data_dir):
    """Return a list of training entries and a dict of holdout entries keyed by entry ID."""
    entries = [
        entry
        for entry in read_table_as_dicts(data_dir, "load_manifest")
        if entry["status"] in ("loaded", "split") and entry["rows_fetched"] is not None
        if entry["rows_fetched"] >= 0 and _count_window_days(entry) > 0
    ]
    holdout = {
        entry["entry_id"]: entry
        for entry in entries
        if entry["run_at"] >= _HOLDOUT_START
    }
    return [entry for entry in entries if entry["entry_id"] not in holdout], holdout


def test_every_holdout_window_has_valid_forecast(spark, data_dir):
    _, holdout = _split_train_holdout(data_dir)
    forecasts = window_volume_forecast(spark, data_dir).collect()
    assert sorted(row.entry_id for row in forecasts) == sorted(holdout)
    for row in forecasts:
        entry = holdout[row.entry_id]
        can_split = entry["dataset"] == "share_float" and _count_window_days(entry) > 1
        assert row.actual_rows == entry["rows_fetched"]
        assert math.isfinite(row.predicted_rows) and row.predicted_rows >= 0
        assert row.presplit == (can_split and row.predicted_rows >= 5500)


def test_forecast_beats_mean_rate_baseline_and_reports_both_errors(
    spark, sample_dir, tmp_path
):
    training, holdout = _split_train_holdout(sample_dir)
    row_totals = collections.Counter()
    day_totals = collections.Counter()
    for entry in training:
        row_totals[entry["dataset"]] += entry["rows_fetched"]
        day_totals[entry["dataset"]] += _count_window_days(entry)
    baseline_mae = statistics.fmean(
        abs(
            e["rows_fetched"]
            - _count_window_days(e)
            * row_totals[e["dataset"]]
            / day_totals[e["dataset"]]
        )
        for e in holdout.values()
    )
    forecasts = window_volume_forecast(spark, sample_dir, str(tmp_path)).collect()
    model_mae = statistics.fmean(
        abs(row.actual_rows - row.predicted_rows) for row in forecasts
    )
    assert model_mae <= 0.85 * baseline_mae
    metrics = Table(spark, str(tmp_path)).version().notes
    assert metrics == pytest.approx(
        {"model_error": model_mae, "baseline_error": baseline_mae}
    )


def test_holdout_targets_do_not_leak_into_forecast(spark, awkward_dir, tmp_path):
    training, holdout = _split_train_holdout(awkward_dir)
    altered = [
        {**entry, "rows_fetched": 10**6, "status": "split"}
        for entry in holdout.values()
    ]
    pq.write_table(
        make_arrow_table(MANIFEST_SCHEMA, training + altered),
        tmp_path / "load_manifest.parquet",
    )
    before, after = (
        dict(
            collect_tuples(
                window_volume_forecast(spark, input_dir), "entry_id", "predicted_rows"
            )
        )
        for input_dir in (awkward_dir, str(tmp_path))
    )
    assert after == pytest.approx(before)


def test_forecast_recovers_level_seasonality_and_trend(spark):
    def make_entry(store_id, week):
        start = date(2020, 1, 1) + timedelta(weeks=week)
        seasonal_factor = 2 if (start + timedelta(days=3)).month in (3, 9) else 1
        row_count = int(200 * store_id * seasonal_factor * 1.2 ** (week / 52))
        bounds = {"window_start": start, "window_end": start + timedelta(days=6)}
        return {
            "store_id": store_id,
            "dataset": "d",
            "rows_fetched": row_count,
            **bounds,
        }

    training = [
        make_entry(store_id, week) for store_id in (1, 2, 5) for week in range(156)
    ]
    holdout = [
        make_entry(store_id, week) for store_id in (1, 5) for week in range(156, 208)
    ]
    unseen_store_entry = {**make_entry(2, 170), "store_id": 9}
    model = volume_forecast.fit(make_df(spark, MANIFEST_SCHEMA, training))
    for row in model.predict(
        make_df(spark, MANIFEST_SCHEMA, [*holdout, unseen_store_entry])
    ).collect():
        assert row.predicted_rows == pytest.approx(row.rows_fetched, rel=0.1)


def test_every_company_gets_prediction_from_training_labels(spark, data_dir):
    codes = {
        row["ts_code"] for row in read_table_as_dicts(data_dir, "stock_company")
    } - {None}
    rows = industry_from_profile(spark, data_dir).collect()
    assert sorted(row.ts_code for row in rows) == sorted(codes)
    labels = {row.industry for row in rows if row.subset == "train"}
    for row in rows:
        is_holdout = "0." in row.ts_code or "5." in row.ts_code
        assert row.subset == (
            "unlabelled" if not row.industry else "test" if is_holdout else "train"
        )
        assert row.predicted_industry in labels and 0 <= row.confidence <= 1


def test_classifier_beats_majority_class_baseline_and_reports_both_accuracies(
    spark, sample_dir, tmp_path
):
    rows = industry_from_profile(spark, sample_dir, str(tmp_path)).collect()
    majority_class = statistics.mode(
        row.industry for row in rows if row.subset == "train"
    )
    test_rows = [row for row in rows if row.subset == "test"]
    accuracy = statistics.fmean(
        row.predicted_industry == row.industry for row in test_rows
    )
    baseline = statistics.fmean(row.industry == majority_class for row in test_rows)
    assert accuracy >= baseline + 0.3
    metrics = Table(spark, str(tmp_path)).version().notes
    assert metrics == pytest.approx(
        {"model_accuracy": accuracy, "baseline_accuracy": baseline}
    )


_PROFILES_SCHEMA = "ts_code string, subset string, industry string, description string"
_PREDICTION_COLUMNS = ("predicted_industry", "confidence")


def test_classifier_fits_only_train_rows_and_does_not_truncate_text(spark):
    profiles = [
        ("1", "train", "矿", "煤炭开采"),
        ("2", "train", "药", "疫苗研发"),
        *[("3", "test", "船", "疫苗研发")] * 5,
        ("4", "unlabelled", None, "，" * 100_000 + "疫苗"),
    ]
    predictions = industry.classify_industries(
        make_df(spark, _PROFILES_SCHEMA, profiles)
    )
    assert dict(collect_tuples(predictions, "ts_code", "predicted_industry")) == dict(
        zip("1234", "矿药药药")
    )


def test_classifier_predicts_single_class_or_null_without_labels(spark):
    profiles = [("1", "unlabelled", None, ""), ("2", "train", "矿", "")]
    predictions = [
        set(
            collect_tuples(
                industry.classify_industries(make_df(spark, _PROFILES_SCHEMA, rows)),
                *_PREDICTION_COLUMNS,
            )
        )
        for rows in (profiles[:1], profiles)
    ]
    assert predictions == [{(None, None)}, {("矿", 1.0)}]
