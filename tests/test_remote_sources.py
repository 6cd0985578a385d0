"""Tests for remote loads: rate limiting, retries, splitting by response size, and failures."""

from __future__ import annotations

import functools
import math
from dataclasses import replace

import pytest
from pyspark.errors import PythonException

from tests.fake_service import FakeClock, FakeService
from tests.helpers import jan, jan_range, collect_tuples
from windrow import (
    COMPANIES,
    UNLOCKS,
    BackfillOptions,
    CallPolicy,
    ClientSource,
    SourceError,
    Store,
    backfill,
    changes_since,
    load_events,
    load_snapshot,
)
from windrow.audits.stores import audit_store
from windrow.functions.windows import WINDOW_BOUNDS
from windrow.plans.windows import tile
from windrow.sources.calls import RateLimiter
from windrow.sources.client_source import build_window_requests
from windrow.sources.remote_scan import RemoteScan

POLICY = CallPolicy(clock=FakeClock, lanes=2)
SMALL_UNLOCKS = replace(UNLOCKS, split_threshold=5)


def make_unlock_row(day, **overrides):
    return {
        "ts_code": "1.SZ",
        "float_date": f"202401{day:02d}",
        "holder_name": "h",
        **overrides,
    }


@pytest.fixture
def service(tmp_path):
    return FakeService(tmp_path / "calls.jsonl")


@pytest.fixture
def source(spark, service):
    return ClientSource(spark, service.connect, POLICY, run_date=jan(31))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_backoff_doubles_up_to_max_delay():
    assert CallPolicy().waits == [2, 4, 8, 16, 32]
    assert CallPolicy(attempts=8).waits[-3:] == [32, 60, 60]
    with pytest.raises(ValueError):
        CallPolicy(attempts=0)


@pytest.mark.parametrize(
    ("failures", "attempts", "waited"), [(0, 1, 0), (2, 3, 6), (9, 6, 62)]
)
def test_failed_request_is_retried_with_backoff(service, failures, attempts, waited):
    service.failures["L"] = failures
    result = RateLimiter(POLICY, 0).ask(
        functools.partial(service.stock_basic, "", list_status="L")
    )
    assert (result.attempts, result.backoff_seconds) == (attempts, waited)
    assert (result.error is not None, len(service.calls())) == (failures >= 6, attempts)


@pytest.mark.parametrize("lanes", [1, 3, 8])
def test_combined_call_rate_across_lanes_matches_rate_limit(lanes):
    start_times = []
    for lane_index in range(lanes):
        clock = FakeClock()
        limiter = RateLimiter(
            CallPolicy(lanes=lanes, clock=lambda lane_clock=clock: lane_clock),
            lane_index,
        )
        start_times += [limiter.ask(clock.now).response for _ in range(100)]
    start_times.sort()
    assert all(
        math.isclose(next_start - start, 0.3)
        for start, next_start in zip(start_times, start_times[1:])
    )


def test_zero_calls_per_minute_disables_rate_limiting():
    clock = FakeClock()
    limiter = RateLimiter(CallPolicy(calls_per_minute=0, clock=lambda: clock), 0)
    assert {limiter.ask(clock.now).response for _ in range(5)} == {FakeClock.seconds}


def test_week_over_split_threshold_is_discarded_and_refetched_by_day(
    service, source, store
):
    service.answers["20240101-20240107"] = [
        make_unlock_row(1, share_type="of the week")
    ] * 6
    for day in range(1, 8):
        service.answers[f"2024010{day}-2024010{day}"] = [make_unlock_row(day)]
    summary = load_events(store, source, SMALL_UNLOCKS, jan_range(1, 7), force=True)

    assert (summary.window_count, summary.row_count, summary.file_count) == (7, 7, 7)
    assert summary.last_end_date == jan(7)
    stored_rows = collect_tuples(
        store.raw_windows(UNLOCKS), *WINDOW_BOUNDS, "share_type"
    )
    assert stored_rows == [(jan(day), jan(day), None) for day in range(1, 8)]
    assert sorted(call["request"] for call in service.calls()) == sorted(
        service.answers
    )
    assert {call["fields"] for call in service.calls()} == {",".join(UNLOCKS.fields)}


def test_rerun_requests_only_split_and_missing_windows(service, source, store):
    service.answers["20240101-20240107"] = [make_unlock_row(1)] * 5
    load_events(store, source, SMALL_UNLOCKS, jan_range(1, 14))
    initial_call_count = len(service.calls())
    summary = load_events(store, source, SMALL_UNLOCKS, jan_range(1, 16))
    requested_windows = sorted(
        call["request"] for call in service.calls()[initial_call_count:]
    )
    assert requested_windows == ["20240101-20240107", "20240115-20240116"]
    assert (summary.window_count, summary.file_count) == (9, 1)


def test_response_is_deduplicated_to_last_row_and_cast_to_schema(
    service, source, store
):
    service.answers["20240101-20240107"] = [
        make_unlock_row(2, float_share=1, float_ratio=0.5, unasked="x"),
        make_unlock_row(2, float_share=2, float_ratio=math.nan),
    ]
    load_events(store, source, UNLOCKS, jan_range(1, 7))
    stored_rows = collect_tuples(
        store.raw_windows(UNLOCKS), "row_seq", "float_share", "float_ratio"
    )
    assert stored_rows == [(2, 2.0, None)]


def test_only_windows_before_failure_are_committed(service, source, store):
    weeks = ["20240101-20240107", "20240108-20240114", "20240115-20240121"]
    service.answers = {week: [make_unlock_row(int(week[6:8]))] for week in weeks}
    service.failures[weeks[1]] = 6
    with pytest.raises(SourceError, match="2024-01-08 to 2024-01-14.*no answer"):
        load_events(store, source, UNLOCKS, jan_range(1, 21))
    assert [call["request"] for call in service.calls()].count(weeks[1]) == 6
    assert store.state(UNLOCKS).last_end_date == jan(7)
    assert collect_tuples(store.raw_windows(UNLOCKS), "window_start") == [(jan(1),)]

    service.failures.clear()
    load_events(store, source, UNLOCKS, jan_range(1, 21), resume=True)
    stored_rows = collect_tuples(store.raw_windows(UNLOCKS), "run_seq", "window_start")
    assert stored_rows == [(1, jan(1)), (2, jan(8)), (2, jan(15))]


def test_store_logs_calls_for_auditing(service, source, store):
    service.failures = {"20240101-20240107": 2, "20240115-20240121": 6}
    with pytest.raises(SourceError):
        load_events(store, source, UNLOCKS, jan_range(1, 21))
    assert collect_tuples(audit_store(store, "retries")) == [
        (0, UNLOCKS.name, 3, 10, 8, 1, 1, 68)
    ]
    pacing = collect_tuples(
        audit_store(store, "pacing"), "call_count", "early_calls", "over_budget"
    )
    assert pacing == [(len(service.calls()), 0, False)]


def test_high_water_mark_stops_before_failed_day_of_split_week(service, source, store):
    service.answers["20240101-20240107"] = [make_unlock_row(1)] * 5
    service.failures["20240107-20240107"] = 6
    with pytest.raises(SourceError):
        load_events(store, source, SMALL_UNLOCKS, jan_range(1, 14))
    assert store.state(UNLOCKS).last_end_date == jan(6)
    status_counts_df = store.entries(UNLOCKS).groupBy("status").count()
    assert collect_tuples(status_counts_df) == [("failed", 1), ("loaded", 6)]


def test_restarted_scan_skips_completed_requests(spark, service, tmp_path):
    service.answers = {
        f"2024010{day}-2024010{day}": [make_unlock_row(day)] * day
        for day in range(1, 7)
    }
    service.failures["20240103-20240103"] = 1
    policy = replace(POLICY, attempts=1, lanes=1)
    scan = RemoteScan(
        service.connect, UNLOCKS, WINDOW_BOUNDS, str(tmp_path / "log"), policy
    )
    requests_df = build_window_requests(tile(spark, jan_range(1, 6), "day"))

    outcomes_df = scan.fetch(requests_df, stop_on_failure=True).outcomes()
    first_run_statuses = collect_tuples(outcomes_df, "window_start", "status")
    assert max(first_run_statuses) == (jan(3), "failed")
    service.failures.clear()
    result = scan.fetch(requests_df)
    assert collect_tuples(result.outcomes(), "rows_fetched") == [
        (day,) for day in range(1, 7)
    ]
    assert result.rows().count() == result.rows().distinct().count() == 21
    assert len(service.calls()) == 7


def test_interrupted_run_resumes_from_response_log(service, source, store, tmp_path):
    service.answers["20240101-20240107"] = [make_unlock_row(1)]
    source = replace(source, response_log=str(tmp_path / "responses"))
    source.feed(UNLOCKS, jan_range(1, 14)).request(
        tile(store.spark, jan_range(1, 7), "week")
    )

    assert load_events(store, source, UNLOCKS, jan_range(1, 14)).row_count == 1
    requested_windows = [call["request"] for call in service.calls()]
    assert requested_windows == ["20240101-20240107", "20240108-20240114"]


def test_task_crash_preserves_completed_responses(service, source, store, tmp_path):
    source = replace(
        source, policy=replace(POLICY, lanes=1), response_log=str(tmp_path / "log")
    )
    daily_dataset, service.fatal = replace(UNLOCKS, grain="day"), "20240120-20240120"
    with pytest.raises(PythonException, match="killed"):
        load_events(store, source, daily_dataset, jan_range(1, 31))
    service.fatal = None
    assert load_events(store, source, daily_dataset, jan_range(1, 31)).file_count == 31
    assert len(service.calls()) == 31


def test_service_outage_stops_after_at_most_six_attempts_per_lane(
    service, source, store
):
    service.failures = {f"202401{day:02d}-202401{day:02d}": 99 for day in range(1, 32)}
    with pytest.raises(SourceError, match="2024-01-01"):
        load_events(store, source, replace(UNLOCKS, grain="day"), jan_range(1, 31))
    assert len(service.calls()) <= 6 * POLICY.lanes


def test_failed_login_is_retried(service, source, store):
    service.failed_logins, service.answers["20240101-20240107"] = 2, [
        make_unlock_row(1)
    ]
    assert load_events(store, source, UNLOCKS, jan_range(1, 7)).row_count == 1
    assert collect_tuples(store.calls(UNLOCKS).filter("error IS NULL"), "attempt") == [
        (3,)
    ]


def test_lanes_are_capped_at_core_count_to_use_full_rate_limit(
    spark, service, tmp_path
):
    scan = RemoteScan(
        service.connect,
        UNLOCKS,
        WINDOW_BOUNDS,
        str(tmp_path),
        replace(POLICY, lanes=500),
    )
    calls_df = scan.fetch(
        build_window_requests(tile(spark, jan_range(1, 24), "day"))
    ).calls()
    start_times = [start for (start,) in collect_tuples(calls_df, "started_at")]
    assert (start_times[-1] - start_times[0]).total_seconds() == pytest.approx(23 * 0.3)


def test_malformed_value_is_stored_as_null_and_quarantined_once(service, source, store):
    week_rows = [
        make_unlock_row(1, float_share="many"),
        make_unlock_row(2, float_share=1.5),
        make_unlock_row(3, float_share="2"),
    ]
    service.answers["20240101-20240107"] = week_rows
    for _ in range(2):
        load_events(store, source, UNLOCKS, jan_range(1, 7), force=True)
    stored_rows = collect_tuples(store.raw_windows(UNLOCKS), "row_seq", "float_share")
    assert stored_rows == [(1, None), (2, 1.5), (3, 2.0)] and len(service.calls()) == 2
    quarantined_rows = collect_tuples(
        store.dirty_values(UNLOCKS).read(), "row.float_date", "column", "text"
    )
    assert quarantined_rows == [("20240101", "float_share", "many")]

    service.answers["SSE"] = [{"ts_code": str(n), "employees": n} for n in ("--", 7.0)]
    load_snapshot(store, source, COMPANIES)
    assert collect_tuples(store.curated(COMPANIES).read(), "employees") == [
        (None,),
        (7,),
    ]
    assert collect_tuples(store.dirty_values(COMPANIES).read(), "position", "text") == [
        (1, "--")
    ]


def test_backfill_passes_status_exchanges_and_fields_to_service(service, source, store):
    service.answers["SZSE"] = [{"ts_code": "A", "city": "first", "employees": 1}]
    service.answers["SSE"] = [
        {"ts_code": "A", "city": "second", "employees": 2},
        {"ts_code": "B"},
    ]
    options = BackfillOptions(
        datasets=["stock_company", "stock_basic"],
        list_status="D",
        exchanges=["SZSE", "SSE"],
        fields={
            "stock_company": ["ts_code", "city", "employees", "email"],
            "stock_basic": [],
        },
    )
    summaries = backfill(store, source, options)

    row_counts = [(summary.dataset, summary.row_count) for summary in summaries]
    assert row_counts == [("stock_basic", 0), ("stock_company", 2)]
    assert service.calls()[0]["list_status"] == "D"
    assert service.calls()[1]["fields"] == "ts_code,city,employees,email"
    curated_rows = collect_tuples(
        store.curated(COMPANIES).read(), "ts_code", "city", "employees", "email"
    )
    assert curated_rows == [("A", "second", 2, None), ("B", None, None, None)]


def test_snapshot_is_not_published_when_shard_fails(service, source, store):
    service.answers["SSE"] = [{"ts_code": "A"}]
    service.failures["BSE"] = 6
    with pytest.raises(SourceError):
        load_snapshot(store, source, COMPANIES)
    assert not store.raw(COMPANIES).exists() and not store.curated(COMPANIES).exists()


def test_multi_batch_response_preserves_row_order(service, source, store):
    holders = [str(n) for n in range(20_001)]
    service.answers["20240101-20240101"] = [
        make_unlock_row(1, holder_name=name) for name in holders
    ]
    load_events(store, source, UNLOCKS, jan_range(1, 1))
    stored_rows = collect_tuples(store.raw_windows(UNLOCKS), "row_seq", "holder_name")
    assert stored_rows == list(enumerate(holders, start=1))


def test_changes_since_detects_keys_returned_outside_requested_window(
    service, source, store
):
    def make_response(share):
        return [
            make_unlock_row(25, float_share=share),
            make_unlock_row(1, float_date=None, float_share=share),
        ]

    service.answers["20240101-20240107"] = [
        *make_response(1.0),
        make_unlock_row(2, float_share=1.0),
    ]
    service.answers["20240108-20240114"] = make_response(2.0)
    load_events(store, source, UNLOCKS, jan_range(1, 7))
    bookmark = store.bookmark(UNLOCKS)
    load_events(store, source, UNLOCKS, jan_range(8, 14))
    changes_df = changes_since(store, UNLOCKS, bookmark)
    assert collect_tuples(
        changes_df, "change_type", "float_date", "old_float_share", "new_float_share"
    ) == [
        ("changed", None, 1.0, 2.0),
        ("changed", "20240125", 1.0, 2.0),
    ]
