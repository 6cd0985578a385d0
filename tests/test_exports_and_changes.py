"""Tests for a store's downstream outputs: plain CSV exports and the change feed since a bookmark."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from tests.helpers import make_df, jan_range, collect_tuples
from tests.test_loads import READINGS, make_readings_source
from windrow import (
    COMPANIES,
    Store,
    TableSource,
    changes_since,
    consolidate,
    export_curated,
    load_events,
    load_snapshot,
)
from windrow.session import temporary_conf
from windrow.sources.tables import SCHEMAS


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"), "parquet")


def _read_csv_export(export_dir):
    """Return the header shared by all CSV files, followed by their records in file name order."""
    files = [path.read_text().splitlines() for path in sorted(export_dir.glob("*.csv"))]
    (header,) = {lines[0] for lines in files}
    return [header, *(line for lines in files for line in lines[1:])]


def test_event_export_is_ordered_by_window_and_position(spark, store, tmp_path):
    source = make_readings_source(
        spark, ("D", 9, "d"), ("B", 5, "old"), ("C", 6, "c"), ("B", 5, "b")
    )
    load_events(store, source, READINGS, jan_range(1, 14))
    with pytest.raises(ValueError, match="no curated"):
        export_curated(store, READINGS, str(tmp_path / "plain"))

    consolidate(store, READINGS)
    with temporary_conf(spark, "spark.sql.adaptive.enabled", "false"):
        export_curated(store, READINGS, str(tmp_path / "plain"))
    expected = ["code,on_date,value", "C,20240106,c", "B,20240105,b", "D,20240109,d"]
    assert _read_csv_export(tmp_path / "plain") == expected
    with pytest.raises(ValueError, match="exists already"):
        export_curated(store, READINGS, str(tmp_path / "plain"))


def test_dimension_export_is_ordered_by_shard(spark, store, tmp_path):
    rows = [
        {
            "row_seq": n,
            "ts_code": f"00{n}",
            "exchange": exchange,
            "pulled_at": datetime(2024, 1, 1),
        }
        for n, exchange in enumerate(["BSE", "SSE", "SZSE", "SSE"])
    ]
    source = TableSource(make_df(spark, SCHEMAS[COMPANIES.name], rows))
    load_snapshot(store, source, COMPANIES.with_fields(["ts_code", "exchange"]))
    export_curated(store, COMPANIES, str(tmp_path / "plain"))
    expected = ["ts_code,exchange", "001,SSE", "003,SSE", "002,SZSE", "000,BSE"]
    assert _read_csv_export(tmp_path / "plain") == expected


def test_changes_are_computed_only_from_reloaded_days(spark, store):
    before = [
        ("A", 2, "a"),
        ("B", 9, "b"),
        ("C", 9, "c"),
        ("D", 10, None),
        ("E", 10, "e"),
    ]
    after = [("A", 2, "not reloaded"), ("B", 9, "b"), ("C", 9, None), ("F", 11, None)]
    load_events(store, make_readings_source(spark, *before), READINGS, jan_range(1, 21))
    load_events(
        store,
        make_readings_source(spark, ("E", 10, "outranks")),
        READINGS,
        jan_range(10, 10),
    )
    bookmark = store.bookmark(READINGS)
    load_events(
        store,
        make_readings_source(spark, *after),
        READINGS,
        jan_range(8, 14),
        force=True,
    )

    changes_df = changes_since(store, READINGS, bookmark)
    assert collect_tuples(changes_df) == [
        ("added", "F", "20240111", None, None),
        ("changed", "C", "20240109", "c", None),
        ("removed", "D", "20240110", None, None),
    ]
    assert not [
        path for path in changes_df.inputFiles() if "2024-01-01_2024-01-07" in path
    ]
    assert changes_since(store, READINGS, store.bookmark(READINGS)).isEmpty()
    assert collect_tuples(
        changes_since(store, READINGS, 1, 2), "code", "new_value"
    ) == [("E", "outranks")]


def test_key_without_date_column_falls_back_to_row_from_another_window(spark, store):
    keyed_by_code = replace(READINGS, key=("code",))
    source = make_readings_source(spark, ("A", 2, "first"), ("A", 9, "last"))
    load_events(store, source, keyed_by_code, jan_range(1, 14))
    load_events(
        store, make_readings_source(spark), keyed_by_code, jan_range(8, 14), force=True
    )
    changes = collect_tuples(
        changes_since(store, keyed_by_code, 1), "change_type", "old_value", "new_value"
    )
    assert changes == [("changed", "last", "first")]


def test_rejects_bookmark_beyond_latest(store):
    assert changes_since(store, READINGS, 0).isEmpty()
    with pytest.raises(ValueError, match="bookmarks"):
        changes_since(store, READINGS, 1)
