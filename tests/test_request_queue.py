"""Tests for the request queue, checked against loading each request and window sequentially."""

from __future__ import annotations

import collections
from datetime import datetime, timedelta

import pytest

from tests.helpers import (
    make_df,
    jan,
    jan_range,
    read_table_as_dicts,
    run_sql,
    sort_rows,
    collect_tuples,
)
from windrow import OFFICERS, UNLOCKS, Store, TableSource, consolidate, load_events
from windrow.audits.coverage import find_gaps
from windrow.audits.repairs import plan_repairs
from windrow.audits.sql import HIGH_WATER_MARK_SQL
from windrow.loads.jobs import run_request_queue
from windrow.loads.queue import SharedStores, run_queue
from windrow.plans.manifest import compute_high_water_marks
from windrow.plans.sql import RESOLVE_RANGES_SQL
from windrow.sources.tables import SCHEMAS
from windrow.storage.table import Table

_DATASETS = {dataset.name: dataset for dataset in (OFFICERS, UNLOCKS)}
_COUNTERS = ("window_count", "file_count", "split_count", "row_count")


def _count_keys_by_day(data_dir):
    keys_by_day = collections.defaultdict(list)
    for name, dataset in _DATASETS.items():
        for row in read_table_as_dicts(data_dir, name):
            keys_by_day[name, row[dataset.date_column]].append(
                tuple(row[c] for c in dataset.key)
            )
    return {
        dataset_day: (len(keys), len(set(keys)))
        for dataset_day, keys in keys_by_day.items()
    }


def _compute_expected_results(data_dir):
    """Yield the ID, expected counters and resulting high-water mark of each valid request."""
    key_counts = _count_keys_by_day(data_dir)
    ranges = {
        row["request_id"]: row
        for row in run_sql(data_dir, RESOLVE_RANGES_SQL).to_pylist()
    }
    states = run_sql(data_dir, HIGH_WATER_MARK_SQL).to_pylist()
    high_water_marks = {
        (state["store_id"], state["dataset"]): state["last_end_date"]
        for state in states
    }
    loaded_windows = {
        (
            entry["store_id"],
            entry["dataset"],
            entry["window_start"],
            entry["window_end"],
        )
        for entry in read_table_as_dicts(data_dir, "load_manifest")
        if entry["status"] == "loaded"
    }
    queue = read_table_as_dicts(data_dir, "load_requests")
    for request in sorted(queue, key=lambda r: (r["submitted_at"], r["request_id"])):
        resolved = ranges[request["request_id"]]
        if resolved["status"] != "ok":
            continue
        dataset, target = _DATASETS[request["dataset"]], (
            request["store_id"],
            request["dataset"],
        )
        days = [
            resolved["range_start"] + timedelta(days=n)
            for n in range(resolved["day_count"])
        ]
        if request["resume"] and target in high_water_marks:
            days = [day for day in days if day > high_water_marks[target]]
        windows = collections.defaultdict(list)
        for n, day in enumerate(days):
            window_keys = {"day": n, "week": n // 7, "month": (day.year, day.month)}
            windows[window_keys[request["grain"] or dataset.grain]].append(day)

        counters = collections.Counter()
        for window in windows.values():
            if (*target, window[0], window[-1]) in loaded_windows and not request[
                "force"
            ]:
                counters.update(window_count=1)
                continue
            daily_counts = {
                day: key_counts.get((dataset.name, f"{day:%Y%m%d}"), (0, 0))
                for day in window
            }
            reaches_threshold = (
                sum(row_count for row_count, _ in daily_counts.values()) >= 5500
            )
            should_split = reaches_threshold and dataset is UNLOCKS and len(window) > 1
            counters.update(split_count=int(should_split))
            for subwindow in [[day] for day in window] if should_split else [window]:
                counters.update(window_count=1)
                if (
                    *target,
                    subwindow[0],
                    subwindow[-1],
                ) not in loaded_windows or request["force"]:
                    loaded_windows.add((*target, subwindow[0], subwindow[-1]))
                    counters.update(
                        file_count=1,
                        row_count=sum(daily_counts[day][1] for day in subwindow),
                    )
            high_water_marks[target] = window[-1]
        yield (
            request["request_id"],
            *(counters[name] for name in _COUNTERS),
            high_water_marks.get(target),
        )


def test_queue_matches_sequential_replay(spark, data_dir, tmp_path):
    report_df = run_request_queue(spark, data_dir, str(tmp_path))
    assert report_df.count() == len(read_table_as_dicts(data_dir, "load_requests"))
    actual = collect_tuples(
        report_df.filter("status = 'ok'"), "request_id", *_COUNTERS, "last_end_date"
    )
    assert actual == sort_rows(_compute_expected_results(data_dir))

    stores = SharedStores(spark, str(tmp_path))
    state_df = stores.state.read()
    assert collect_tuples(state_df) == collect_tuples(
        compute_high_water_marks(stores.entries()), *state_df.columns
    )


def _make_source_tables(spark, float_share):
    days = [2, 2, 9, 16] + [12] * 5500
    unlocks = [
        {
            "row_seq": n,
            "ts_code": "A",
            "float_date": f"202401{day:02d}",
            "float_share": float_share,
        }
        for n, day in enumerate(days)
    ]
    return {
        OFFICERS.name: make_df(spark, SCHEMAS[OFFICERS.name], []),
        UNLOCKS.name: make_df(spark, SCHEMAS[UNLOCKS.name], unlocks),
    }


def _make_requests_df(spark, *requests):
    rows = [
        {
            "request_id": request_id,
            "store_id": store_id,
            "dataset": UNLOCKS.name,
            "start_date": f"{date_range.start:%Y%m%d}",
            "end_date": f"{date_range.end:%Y%m%d}",
            "submitted_at": datetime(2024, 2, 1, request_id),
            **options,
        }
        for request_id, (store_id, date_range, options) in enumerate(requests)
    ]
    return make_df(spark, SCHEMAS["load_requests"], rows)


def test_shared_store_matches_standalone_store(spark, tmp_path):
    first_pass = [
        (1, jan_range(1, 10), {}),
        (1, jan_range(1, 20), {"resume": True}),
        (2, jan_range(2, 2), {}),
    ]
    second_pass = [(1, jan_range(1, 7), {"force": True})]
    shared_stores = SharedStores(spark, str(tmp_path / "shared"))
    standalone_store = Store(spark, str(tmp_path / "own"), "parquet")
    queued_requests = []
    for float_share, requests in ((1.0, first_pass), (2.0, second_pass)):
        tables = _make_source_tables(spark, float_share)
        queued_requests = queued_requests + requests
        assert run_queue(
            shared_stores, _make_requests_df(spark, *queued_requests), tables
        ).count() == len(requests)
        for store_id, date_range, options in requests:
            if store_id == 1:
                load_events(
                    standalone_store,
                    TableSource(tables[UNLOCKS.name]),
                    UNLOCKS,
                    date_range,
                    **options,
                )

    assert collect_tuples(shared_stores.raw_windows(1, UNLOCKS)) == collect_tuples(
        standalone_store.raw_windows(UNLOCKS)
    )
    expected_df = standalone_store.entries(UNLOCKS).drop(
        "entry_id", "store_id", "run_at"
    )
    assert collect_tuples(
        shared_stores.entries().filter("store_id = 1"), *expected_df.columns
    ) == collect_tuples(expected_df)
    other_store_df = shared_stores.raw_windows(2, UNLOCKS)
    assert collect_tuples(other_store_df, "float_date", "float_share") == [
        ("20240102", 1.0)
    ]
    assert collect_tuples(shared_stores.state.read(), "store_id", "last_end_date") == [
        (1, jan(7)),
        (2, jan(2)),
    ]

    exported_store = shared_stores.as_store(
        Store(spark, str(tmp_path / "out"), "parquet", 1), UNLOCKS
    )
    assert exported_store.state(UNLOCKS).last_end_date == jan(7)
    assert consolidate(exported_store, UNLOCKS) == consolidate(
        standalone_store, UNLOCKS
    )
    assert collect_tuples(exported_store.curated_events(UNLOCKS)) == collect_tuples(
        standalone_store.curated_events(UNLOCKS)
    )


def test_planned_repairs_run_unmodified_and_fill_all_gaps(spark, tmp_path):
    windows = [(1, 7, 700), (8, 14, 0), (18, 24, 700), (25, 31, 700)]
    entries = [
        (
            start_day,
            1,
            UNLOCKS.name,
            1,
            datetime(2024, 2, 1),
            jan(start_day),
            jan(end_day),
            "loaded",
            n,
            n,
        )
        for start_day, end_day, n in windows
    ]
    stores = SharedStores(spark, str(tmp_path))
    stores.adopt_history(make_df(spark, SCHEMAS["load_manifest"], entries))
    repairs_df = plan_repairs(stores.entries())
    assert collect_tuples(repairs_df, "reason", "start_date", "end_date", "force") == [
        ("gap", "20240115", "20240117", False),
        ("thin_window", "20240108", "20240114", True),
    ]
    report_df = run_queue(stores, repairs_df, _make_source_tables(spark, 1.0))
    assert collect_tuples(report_df, "status", "row_count") == [("ok", 1), ("ok", 2)]
    assert find_gaps(stores.entries()).isEmpty()


def test_rerun_after_failure_before_report_is_idempotent(spark, tmp_path, monkeypatch):
    original_publish = Table.publish

    def fail_on_report_publish(table, *args, **kwargs):
        if table.path.endswith("/reports"):
            raise InterruptedError
        original_publish(table, *args, **kwargs)

    stores = SharedStores(spark, str(tmp_path))
    requests_df = _make_requests_df(spark, (1, jan_range(1, 10), {}))
    tables = _make_source_tables(spark, 1.0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "publish", fail_on_report_publish)
        run_queue(stores, requests_df, tables)
    assert collect_tuples(
        run_queue(stores, requests_df, tables), "run_seq", "file_count"
    ) == [(1, 2)]
    assert stores.entries().count() == stores.raw_windows(1, UNLOCKS).count() == 2
