"""Check that loads scan no more rows than necessary. The share unlocks are synthetic test data."""

from __future__ import annotations

import itertools
from dataclasses import replace

import pytest

from tests.fake_service import FakeClock, FakeService
from tests.helpers import make_df, jan, jan_range, collect_tuples
from windrow import (
    UNLOCKS,
    CallPolicy,
    ClientSource,
    Store,
    TableSource,
    consolidate,
    load_events,
)
from windrow.session import temporary_conf
from windrow.sources.tables import SCHEMAS, read_table

SMALL_UNLOCKS = replace(UNLOCKS, split_threshold=20)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"), "parquet")


@pytest.fixture
def service(tmp_path):
    return FakeService(tmp_path / "calls.jsonl")


@pytest.fixture
def client(spark, service):
    return ClientSource(spark, service.connect, CallPolicy(clock=FakeClock, lanes=2))


@pytest.fixture
def table(spark, tmp_path):
    """Return a source with two versions each of a null, an empty and a named holder per day.

    The second week exceeds the split threshold of ``SMALL_UNLOCKS``.
    """
    days = [f"202401{day:02d}" for day in (7, 8, 9, 13, 14, 22)] + [
        None,
        "",
        "2024010x",
    ]
    rows = [
        {"row_seq": n, "float_date": day, "holder_name": holder}
        for n, (day, holder, _) in enumerate(
            itertools.product(days, (None, "", "h"), range(2))
        )
    ]
    make_df(spark, SCHEMAS[UNLOCKS.name], rows).write.parquet(
        f"{tmp_path}/share_float.parquet"
    )
    return TableSource(read_table(spark, str(tmp_path), UNLOCKS.name))


def count_scanned_rows(spark, action, path):
    """Run ``action`` and return the sorted row counts of file scans whose location contains ``path``."""
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_execution_ids_desc():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            execution.executionId()
            for execution in as_java(status_store.executionsList().reverse())
        )

    def get_output_row_count(execution_id, node):
        (metric,) = (
            m for m in as_java(node.metrics()) if m.name() == "number of output rows"
        )
        values = {
            v._1(): v._2()
            for v in as_java(status_store.executionMetrics(execution_id).toSeq())
        }
        return int(values.get(metric.accumulatorId(), "0").replace(",", ""))

    previous_id = next(get_execution_ids_desc(), -1)
    with temporary_conf(spark, "spark.sql.maxMetadataStringLength", "10000"):
        action()
    return sorted(
        get_output_row_count(execution_id, node)
        for execution_id in itertools.takewhile(
            lambda x: x > previous_id, get_execution_ids_desc()
        )
        for node in as_java(status_store.planGraph(execution_id).allNodes())
        if "FileScan" in node.desc() and path in node.desc()
    )


def test_response_scan_skips_split_weeks_and_rereads_only_dirty_rows(
    spark, service, client, store
):
    day_rows = [
        {"float_date": "20240102", "holder_name": str(n), "float_share": "1"}
        for n in range(30)
    ]
    # The malformed value is synthetic test data.
    day_rows[7]["float_share"] = "--"
    service.answers = {"20240101-20240107": day_rows, "20240102-20240102": day_rows}

    def load():
        load_events(store, client, SMALL_UNLOCKS, jan_range(1, 7))

    assert count_scanned_rows(spark, load, "/answers") == [1, 30]
    stored = collect_tuples(
        store.raw_windows(UNLOCKS), "row_seq", "holder_name", "float_share"
    )
    assert stored == [(n + 1, str(n), None if n == 7 else 1.0) for n in range(30)]
    assert collect_tuples(store.dirty_values(UNLOCKS).read(), "position", "text") == [
        (8, "--")
    ]


def test_preserves_order_with_null_keys_duplicates_empty_responses_and_dirty_rows(
    service, client, store
):
    # The malformed values are synthetic test data.
    service.answers["20240101-20240107"] = [
        {"holder_name": None, "float_share": "--", "float_ratio": ""},
        {"holder_name": None, "float_share": "2", "float_ratio": None},
        {"holder_name": "", "float_share": "3", "float_ratio": "3"},
        {"holder_name": "", "float_share": None, "float_ratio": "?"},
    ]
    service.answers["20240108-20240114"] = [{"float_share": "--"}] * 2
    service.answers["20240115-20240121"] = []
    assert (
        load_events(
            store, client, UNLOCKS, jan_range(1, 28), windows_per_commit=2
        ).file_count
        == 4
    )

    stored = collect_tuples(
        store.raw_windows(UNLOCKS), "row_seq", "holder_name", "float_share"
    )
    assert stored == [(2, None, None), (2, None, 2.0), (4, "", None)]
    assert collect_tuples(
        store.dirty_values(UNLOCKS).read(), "position", "column", "text"
    ) == [
        (1, "float_ratio", ""),
        (1, "float_share", "--"),
        (1, "float_share", "--"),
        (2, "float_share", "--"),
        (4, "float_ratio", "?"),
    ]
    assert store.calls(UNLOCKS).count() == len(service.calls()) == 4


def test_source_table_is_counted_once_across_commits(spark, store, table):
    def load():
        load_events(
            store,
            table,
            SMALL_UNLOCKS,
            jan_range(1, 28),
            force=True,
            windows_per_commit=2,
        )

    assert len(count_scanned_rows(spark, load, "share_float.parquet")) == 1 + 2
    high_water_marks = [
        store.manifest(UNLOCKS).version(n).notes["last_end_date"] for n in (1, 2)
    ]
    assert high_water_marks == ["2024-01-14", "2024-01-28"]
    status_counts = store.entries(UNLOCKS).groupBy("status").count()
    assert collect_tuples(status_counts) == [("loaded", 10), ("split", 1)]
    assert collect_tuples(store.raw_windows(UNLOCKS), "row_seq") == [
        (n,) for n in range(1, 36, 2)
    ]
    window_starts = collect_tuples(
        store.raw_windows(UNLOCKS).select("window_start").distinct()
    )
    assert window_starts == [(jan(day),) for day in (1, 8, 9, 13, 14, 22)]


def test_overlapping_load_scans_manifest_once(spark, store, table):
    unsplit_dataset = replace(UNLOCKS, split_threshold=None)
    duplicated_source = TableSource(table.table.union(table.table))
    load_events(store, duplicated_source, unsplit_dataset, jan_range(3, 28))

    def load():
        load_events(
            store,
            duplicated_source,
            unsplit_dataset,
            jan_range(1, 28),
            windows_per_commit=2,
        )

    assert len(count_scanned_rows(spark, load, "/state/")) == 1
    assert consolidate(store, UNLOCKS) == 18
    window_starts = [jan(day) for day in (3, 8, 8, 10, 10, 22)]
    curated = collect_tuples(store.curated_events(UNLOCKS), "row_seq", "window_start")
    assert curated == [(n, window_starts[n // 6]) for n in range(1, 36, 2)]
