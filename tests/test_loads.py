"""Tests for table loads: splits, skips, high-water marks, forced reloads, snapshots and consolidation."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, create_map, lit

from tests.helpers import make_df, jan, jan_range, collect_tuples
from windrow import (
    COMPANIES,
    BackfillOptions,
    EventDataset,
    Store,
    TableSource,
    backfill,
    consolidate,
    load_events,
    load_snapshot,
    publish_current,
    refresh,
)
from windrow.functions.windows import WINDOW_BOUNDS
from windrow.loads import events
from windrow.loads.consolidate import consolidate_rows
from windrow.plans.manifest import compute_high_water_marks
from windrow.quality.shards import find_shard_conflicts
from windrow.sources.tables import SCHEMAS
from windrow.storage.files import FORMATS
from windrow.storage.store import LoadState
from windrow.storage.table import Table

READINGS = EventDataset(
    name="readings",
    columns={
        "row_seq": "bigint",
        "code": "string",
        "on_date": "string",
        "value": "string",
    },
    key=("code", "on_date"),
    date_column="on_date",
    grain="week",
    split_threshold=5,
)


def make_readings_source(spark, *rows):
    """Build a source from (code, day of January, value) rows, preserving their order."""
    numbered_rows = [
        (n, code, f"202401{day:02d}", value)
        for n, (code, day, value) in enumerate(rows)
    ]
    return TableSource(make_df(spark, READINGS.schema(), numbered_rows))


def get_summary_counts(summary):
    return (
        summary.window_count,
        summary.row_count,
        summary.file_count,
        summary.fetch_count,
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_week_splits_on_row_count_before_deduplication(spark, store, tmp_path, caplog):
    source = make_readings_source(spark, *[("A", 3, "x")] * 4, *[("A", 9, "x")] * 5)
    summary = load_events(store, source, READINGS, jan_range(1, 14))

    assert get_summary_counts(summary) == (8, 2, 8, 9)
    assert store.state(READINGS) == LoadState(1, jan(14), windows=8, rows=2)
    assert sorted(
        path.name for path in tmp_path.glob("raw/readings/load_window=*")
    ) == [
        "load_window=2024-01-01_2024-01-07",
        "load_window=2024-01-09_2024-01-09",
    ]
    entries = collect_tuples(
        store.entries(READINGS),
        *WINDOW_BOUNDS,
        "status",
        "rows_fetched",
        "rows_written",
    )
    assert entries[:4] == [
        (jan(1), jan(7), "loaded", 4, 1),
        (jan(8), jan(8), "loaded", 0, 0),
        (jan(8), jan(14), "split", 5, None),
        (jan(9), jan(9), "loaded", 5, 1),
    ]
    assert "1 stored window(s) may be truncated: 2024-01-09_2024-01-09" in caplog.text


def test_rerun_skips_stored_windows_but_refetches_split_week(spark, store, tmp_path):
    source = make_readings_source(spark, *[("A", 3, "x")] * 5, ("A", 9, "x"))
    load_events(store, source, READINGS, jan_range(1, 14))
    files = set(tmp_path.glob("raw/**/*.csv"))

    summary = load_events(store, source, READINGS, jan_range(1, 14))
    assert get_summary_counts(summary) == (8, 0, 0, 1)
    assert summary.last_end_date == jan(7)
    assert set(tmp_path.glob("raw/**/*.csv")) == files


def test_resume_aligns_weeks_to_day_after_high_water_mark(spark, store):
    source = make_readings_source(spark, ("A", 2, "x"), ("A", 19, "x"))
    load_events(store, source, READINGS, jan_range(1, 10), resume=True)
    load_events(store, source, READINGS, jan_range(1, 20), resume=True)
    second_run = store.entries(READINGS).filter("run_seq = 2")
    assert collect_tuples(second_run, *WINDOW_BOUNDS) == [
        (jan(11), jan(17)),
        (jan(18), jan(20)),
    ]

    noop_summary = load_events(
        store, source, READINGS, jan_range(1, 20), resume=True, force=True
    )
    assert (get_summary_counts(noop_summary), noop_summary.last_end_date) == (
        (0, 0, 0, 0),
        jan(20),
    )


def test_high_water_mark_tracks_last_write_and_ignores_skips(spark, store):
    source = make_readings_source(spark, ("A", 2, "x"))
    load_events(store, source, READINGS, jan_range(15, 21))
    load_events(store, source, READINGS, jan_range(1, 21))
    assert store.state(READINGS) == LoadState(2, jan(14), windows=2, rows=1)
    load_events(store, source, READINGS, jan_range(15, 21))
    assert store.state(READINGS) == LoadState(3, jan(14), windows=2, rows=1)
    assert collect_tuples(
        compute_high_water_marks(store.entries(READINGS)), "last_end_date"
    ) == [(jan(14),)]


@pytest.mark.parametrize("file_format", FORMATS)
def test_later_window_takes_precedence_even_if_fetched_first(
    spark, tmp_path, file_format
):
    store = Store(spark, str(tmp_path), file_format)
    load_events(
        store,
        make_readings_source(spark, ("001", 4, "first")),
        READINGS,
        jan_range(3, 9),
    )
    load_events(
        store,
        make_readings_source(spark, ("001", 4, "second"), ("B", 1, "NA")),
        READINGS,
        jan_range(1, 7),
    )
    for _ in range(2):
        assert consolidate(store, READINGS) == 2
        curated = store.curated_events(READINGS)
        assert collect_tuples(curated, "code", "value") == [
            ("001", "first"),
            ("B", "NA"),
        ]


def test_stale_week_overrides_only_first_day_of_forced_split(spark, store):
    load_events(
        store,
        make_readings_source(spark, ("A", 1, "old"), ("A", 2, "old")),
        READINGS,
        jan_range(1, 7),
    )
    updated_source = make_readings_source(
        spark, *[("A", day, "new") for day in (1, 2, 2, 2, 2)]
    )
    load_events(store, updated_source, READINGS, jan_range(1, 7), force=True)
    consolidate(store, READINGS)
    curated = store.curated_events(READINGS)
    assert collect_tuples(curated, "on_date", "value") == [
        ("20240101", "old"),
        ("20240102", "new"),
    ]


@pytest.mark.parametrize(
    ("dataset", "second_span", "keeps_files"),
    [
        (READINGS, jan_range(8, 14), True),
        (READINGS, jan_range(2, 14), False),
        (READINGS, jan_range(1, 14), False),
        (replace(READINGS, key=("code",)), jan_range(8, 14), False),
    ],
    ids=["later days", "overlap", "rewritten window", "no date in the key"],
)
@pytest.mark.parametrize("file_format", FORMATS)
def test_incremental_consolidation_matches_full_rebuild(
    spark, tmp_path, file_format, dataset, second_span, keeps_files
):
    store = Store(spark, str(tmp_path), file_format)
    load_events(
        store, make_readings_source(spark, ("A", 3, "old")), dataset, jan_range(1, 7)
    )
    consolidate(store, dataset)
    initial_files = set(store.curated_events(dataset).inputFiles())

    source = make_readings_source(
        spark, ("A", 3, "new"), ("A", 9, "new"), ("", 9, "x"), (None, 9, "y")
    )
    load_events(store, source, dataset, second_span, force=True)
    rebuilt = collect_tuples(consolidate_rows(store.raw_windows(dataset), dataset))
    assert consolidate(store, dataset) == len(rebuilt)
    assert collect_tuples(store.curated_events(dataset)) == rebuilt
    assert (
        initial_files < set(store.curated_events(dataset).inputFiles())
    ) == keeps_files


def test_copying_non_overlapping_windows_matches_full_deduplication(spark, tmp_path):
    store = Store(spark, str(tmp_path), "parquet")
    monthly = replace(READINGS, grain="month", split_threshold=None)
    source = make_readings_source(
        spark, *[("A", day, value) for day in range(1, 32) for value in "xy"]
    )
    # An isolated window, an earlier isolated one, one containing the first,
    # then two disjoint windows nested in the third.
    for bounds in [(10, 11), (1, 4), (5, 20), (6, 6), (20, 20)]:
        load_events(store, source, monthly, jan_range(*bounds))
        rebuilt = collect_tuples(consolidate_rows(store.raw_windows(monthly), monthly))
        assert consolidate(store, monthly) == len(rebuilt)
        assert collect_tuples(store.curated_events(monthly)) == rebuilt


@pytest.mark.parametrize(
    ("first", "file_format"),
    [(READINGS.with_fields(["code", "value"]), "parquet"), (READINGS, "csv")],
    ids=["without the date", "as CSV"],
)
def test_windows_with_possible_duplicate_keys_are_never_copied(
    spark, tmp_path, first, file_format
):
    source = make_readings_source(
        spark, *[(code, day, "x") for code in ("", None) for day in (1, 9, 16)]
    )
    load_events(
        Store(spark, str(tmp_path), file_format), source, first, jan_range(1, 14)
    )
    store = Store(spark, str(tmp_path), "parquet")
    load_events(store, source, READINGS, jan_range(15, 21))
    assert (store.raw_windows(READINGS).count(), consolidate(store, READINGS)) == (6, 4)


def test_truncation_warning_lists_every_day_at_threshold(spark, store, caplog):
    source = make_readings_source(spark, *[("A", day, "x") for day in range(1, 31)] * 5)
    load_events(store, source, READINGS, jan_range(1, 30))
    assert all(jan_range(day, day).label in caplog.text for day in range(1, 31))


def test_interrupted_run_resumes_from_last_committed_chunk(
    spark, tmp_path, monkeypatch
):
    original_commit = events.commit_run

    def fail_after_two_commits(store, *args, **kwargs):
        if store.manifest(READINGS).version().number == 2:
            raise InterruptedError
        return original_commit(store, *args, **kwargs)

    source = make_readings_source(
        spark, *[(code, day, "x") for code in "AAB" for day in (1, 2, 9, 23)]
    )
    unchunked, chunked, interrupted = (
        Store(spark, str(tmp_path / name)) for name in "abc"
    )
    summary = load_events(unchunked, source, READINGS, jan_range(1, 25))
    assert (
        load_events(chunked, source, READINGS, jan_range(1, 25), windows_per_commit=3)
        == summary
    )
    assert chunked.state(READINGS) == unchunked.state(READINGS)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(events, "commit_run", fail_after_two_commits)
        load_events(
            interrupted, source, READINGS, jan_range(1, 25), windows_per_commit=1
        )
    assert interrupted.state(READINGS) == LoadState(1, jan(14), windows=8, rows=6)
    resumed = load_events(interrupted, source, READINGS, jan_range(1, 25), resume=True)
    assert (resumed.fetch_count, resumed.last_end_date) == (2, jan(25))
    rows = [
        collect_tuples(s.raw_windows(READINGS).drop("run_seq"))
        for s in (unchunked, chunked, interrupted)
    ]
    assert rows[0] == rows[1] == rows[2]


@pytest.mark.parametrize("file_format", FORMATS)
def test_direct_zone_reads_return_only_live_rows(spark, tmp_path, file_format):
    def read_codes(zone):
        path = str(tmp_path / zone / READINGS.name)
        return collect_tuples(
            spark.read.format(file_format).load(path, header=True), "code"
        )

    store = Store(spark, str(tmp_path), file_format)
    for rows in ([("A", 1, "x"), ("B", 9, "x")], [("C", 2, "x")]):
        load_events(
            store,
            make_readings_source(spark, *rows),
            READINGS,
            jan_range(1, 14),
            force=True,
        )
        consolidate(store, READINGS)
    assert read_codes("raw") == read_codes("curated") == [("C",)]


@pytest.mark.parametrize("file_format", FORMATS)
def test_emptied_dimension_keeps_path_and_columns(spark, tmp_path, file_format):
    store = Store(spark, str(tmp_path), file_format)
    companies_df = _make_companies_source(
        spark, datetime(2024, 1, 1), ("A", "SZSE"), ("A", "SSE")
    ).table
    for df, expected in ((companies_df, [("SZSE",)]), (companies_df.limit(0), [])):
        path = publish_current(store, df, COMPANIES)
        published_df = spark.read.format(file_format).load(path, header=True)
        assert tuple(published_df.columns) == COMPANIES.stored_columns
        assert collect_tuples(published_df, "exchange") == expected


@pytest.mark.parametrize("file_format", FORMATS)
def test_refresh_reloads_only_changed_windows_and_matches_fresh_load(
    spark, tmp_path, file_format
):
    unchanged = [("", 25, ""), (None, 26, None)]
    old = make_readings_source(
        spark, ("A", 1, "old"), ("A", 9, "withdrawn"), ("A", 17, "old"), *unchanged
    )
    new = make_readings_source(
        spark, ("A", 1, "new"), *[("B", 4, "x")] * 5, ("A", 17, "new"), *unchanged * 2
    )
    store, fresh_store = (
        Store(spark, str(tmp_path / name), file_format) for name in ("old", "fresh")
    )
    load_events(store, old, READINGS, jan_range(1, 28))
    load_events(store, old, READINGS, jan_range(3, 5))

    assert collect_tuples(refresh(store, new.table, READINGS)) == [
        (jan(1), jan(7), 1, 2),
        (jan(3), jan(5), 0, 1),
        (jan(8), jan(14), 1, 0),
        (jan(15), jan(21), 1, 1),
    ]
    reloaded = store.entries(READINGS).filter("run_seq = 3 AND rows_written > 0")
    fetched = collect_tuples(reloaded, "window_end", "rows_fetched")
    assert fetched == [(jan(1), 1), (jan(4), 5), (jan(21), 1)]
    assert refresh(store, new.table, READINGS).isEmpty()

    load_events(fresh_store, new, READINGS, jan_range(1, 28))
    assert consolidate(store, READINGS) == consolidate(fresh_store, READINGS) == 5
    tables = [
        collect_tuples(s.curated_events(READINGS), *READINGS.fields)
        for s in (store, fresh_store)
    ]
    assert tables[0] == tables[1]


def test_resume_after_refresh_fetches_nothing(spark, store):
    load_events(
        store, make_readings_source(spark, ("A", 2, "old")), READINGS, jan_range(1, 28)
    )
    corrected = make_readings_source(spark, ("A", 2, "new"))
    assert refresh(store, corrected.table, READINGS).count() == 1
    resumed = load_events(store, corrected, READINGS, jan_range(1, 28), resume=True)
    assert (resumed.window_count, resumed.last_end_date) == (0, jan(28))


def test_empty_raw_zone_leaves_curated_table_unchanged(spark, store):
    assert consolidate(store, READINGS) == 0
    assert (
        store.raw_windows(READINGS).isEmpty() and not store.curated(READINGS).exists()
    )

    load_events(
        store, make_readings_source(spark, ("A", 1, "x")), READINGS, jan_range(1, 7)
    )
    consolidate(store, READINGS)
    load_events(
        store, make_readings_source(spark), READINGS, jan_range(1, 7), force=True
    )
    assert store.raw_windows(READINGS).isEmpty()
    assert consolidate(store, READINGS) == 0
    assert store.curated_events(READINGS).count() == 1


def test_recovers_from_crash_between_data_and_state_commits(spark, store, monkeypatch):
    original_publish = Table.publish

    def fail_on_state_publish(table, *args, **kwargs):
        if "/state/" in table.path:
            raise InterruptedError
        original_publish(table, *args, **kwargs)

    source = make_readings_source(spark, ("A", 1, "x"), ("B", 9, "x"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "publish", fail_on_state_publish)
        load_events(store, source, READINGS, jan_range(1, 14))
    assert store.state(READINGS) == LoadState()

    load_events(store, source, READINGS, jan_range(1, 14), resume=True)
    assert collect_tuples(store.raw_windows(READINGS), "code") == [("A",), ("B",)]


def test_custom_dataset_supports_date_type_and_nested_columns(spark, tmp_path):
    columns = {
        "n": "bigint",
        "day": "date",
        "price": "decimal(9,2)",
        "tags": "map<string,int>",
    }
    dataset = EventDataset(
        name="t", columns=columns, key=("day",), order=("n",), date_column="day"
    )
    df = spark.range(2).select(
        col("id").alias("n"),
        lit(jan(2)).alias("day"),
        col("id").cast("decimal(9,2)").alias("price"),
        create_map(lit("a"), lit(1)).alias("tags"),
    )
    store = Store(spark, str(tmp_path), "parquet")
    load_events(store, TableSource(df), replace(dataset, grain="day"), jan_range(1, 3))
    consolidate(store, dataset)
    curated = (
        store.curated_events(dataset).select(*WINDOW_BOUNDS, "price", "tags").collect()
    )
    assert list(map(tuple, curated)) == [(jan(2), jan(2), Decimal(1), {"a": 1})]


def _make_companies_source(spark, pulled_at, *rows):
    records = [
        {"row_seq": n, "ts_code": code, "exchange": exchange, "pulled_at": pulled_at}
        for n, (code, exchange) in enumerate(rows)
    ]
    return TableSource(make_df(spark, SCHEMAS[COMPANIES.name], records))


def test_later_exchange_takes_precedence_and_empty_exchange_is_counted(spark, store):
    source = _make_companies_source(
        spark, datetime(2024, 1, 1), ("A", "SZSE"), ("A", "SSE"), ("B", "OTC")
    )
    assert get_summary_counts(load_snapshot(store, source, COMPANIES)) == (3, 1, 2, 3)
    assert collect_tuples(store.curated(COMPANIES).read(), "ts_code", "exchange") == [
        ("A", "SZSE")
    ]


def test_company_in_two_requested_exchanges_is_shard_conflict(spark):
    rows = [
        ("A", "BSE"),
        ("A", "SSE"),
        ("A", "SSE"),
        ("B", "SSE"),
        ("B", "SSE"),
        ("B", "OTC"),
    ]
    conflicts = find_shard_conflicts(
        _make_companies_source(spark, datetime(2024, 1, 1), *rows).table, COMPANIES
    )
    assert collect_tuples(conflicts.drop("pulled_at")) == [("A", "SSE,BSE", "BSE", 3)]


def test_empty_snapshot_overwrites_its_run_date_and_curated_table(spark, store):
    load_snapshot(
        store,
        _make_companies_source(spark, datetime(2024, 1, 1), ("A", "SSE")),
        COMPANIES,
    )
    load_snapshot(
        store,
        _make_companies_source(spark, datetime(2024, 1, 1, 16), ("B", "SSE")),
        COMPANIES,
    )
    load_snapshot(
        store,
        _make_companies_source(spark, datetime(2024, 1, 2, 9), ("C", "OTC")),
        COMPANIES,
    )
    assert collect_tuples(store.raw(COMPANIES).read(), "run_date", "ts_code") == [
        (date(2024, 1, 1), "A")
    ]
    assert store.curated(COMPANIES).read().isEmpty()


@pytest.mark.parametrize(
    "options",
    [
        BackfillOptions(datasets=["stock_basic", "prices"]),
        BackfillOptions(grains={"share_float": "year"}),
        BackfillOptions(grains={"stock_basic": "day"}),
        BackfillOptions(fields={"prices": ["close"]}),
        BackfillOptions(start_date="2024-01-01"),
        BackfillOptions(start_date="20240102", end_date="20240101"),
    ],
)
def test_rejects_invalid_backfill_options_before_writing(
    spark, store, tmp_path, options
):
    with pytest.raises(ValueError):
        backfill(store, make_readings_source(spark), options)
    assert not list(tmp_path.iterdir())


def test_rejects_unknown_file_format(spark, tmp_path):
    with pytest.raises(ValueError):
        Store(spark, str(tmp_path), "xlsx")


def test_rejects_field_with_reserved_column_name():
    with pytest.raises(ValueError, match="run_seq"):
        READINGS.with_fields(["code", "run_seq"])
