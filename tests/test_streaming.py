"""Tests that streams match batch results regardless of arrival order, batch size and restarts."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import assert_tables_equal, run_sql
from windrow import UNLOCKS
from windrow.session import new_scratch_path
from windrow.sources.tables import stream_table
from windrow.sql_parts import DATED_UNLOCKS
from windrow.storage.table import Table
from windrow.streaming import jobs, sql
from windrow.streaming.curated import consolidate_events
from windrow.streaming.runner import Sink

_SOURCE_TABLE_BY_JOB = {
    "stream_consolidate": "share_float",
    "stream_raw_file_ingest": "folder_files",
    "stream_security_upsert": "stock_basic",
    "stream_window_overflow": "share_float",
    "stream_load_progress": "load_manifest",
    "stream_unlock_alerts": "share_float",
    "stream_call_health": "call_log",
}


def _write_micro_batches(source_dir, table_name, landing_dir):
    """Write a randomly ordered table to the landing directory as three unevenly sized files.

    Yields the batch index after each file is written.
    """
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    (landing_dir / f"{table_name}.parquet").mkdir(parents=True)
    if table_name != "stock_basic":
        shutil.copy(f"{source_dir}/stock_basic.parquet", landing_dir)
    offsets = [0, len(table) // 2, len(table) // 2 + 9, len(table)]
    for batch_index, (start, end) in enumerate(zip(offsets, offsets[1:])):
        staging_path = landing_dir / f"{batch_index}.parquet"
        pq.write_table(table[start:end], staging_path)
        staging_path.rename(landing_dir / f"{table_name}.parquet" / staging_path.name)
        yield batch_index


@pytest.mark.parametrize("name", _SOURCE_TABLE_BY_JOB)
def test_stream_matches_batch_result_after_restarts_and_mid_batch_failure(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    original_take = Sink.take

    def write_batch_then_fail(sink, batch, notes):
        original_take(sink, batch, notes)
        raise InterruptedError

    job = getattr(jobs, name)
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    for batch_index in _write_micro_batches(
        awkward_dir, _SOURCE_TABLE_BY_JOB[name], landing_dir
    ):
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Sink, "take", write_batch_then_fail)
                job(spark, str(landing_dir), output_dir)
        else:
            result_df = job(spark, str(landing_dir), output_dir)
    assert_tables_equal(
        result_df, run_sql(awkward_dir, getattr(sql, f"{name.upper()}_SQL"))
    )


def test_running_stream_publishes_each_batch_and_retains_all_raw_rows(
    spark, awkward_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    micro_batches = _write_micro_batches(awkward_dir, UNLOCKS.name, landing_dir)
    next(micro_batches)
    unlocks_df = stream_table(spark, str(landing_dir), UNLOCKS.name)
    stream = consolidate_events(
        unlocks_df, UNLOCKS, output_dir, interval="100 milliseconds"
    )
    try:
        stream.query.processAllAvailable()
        row_counts = [stream.read().count()]
        for _ in micro_batches:
            stream.query.processAllAvailable()
            row_counts.append(stream.read().count())
    finally:
        stream.query.stop()
    assert row_counts == sorted(row_counts) and row_counts[0] < row_counts[-1]
    assert row_counts[-1] == len(run_sql(awkward_dir, sql.STREAM_CONSOLIDATE_SQL))
    raw_row_count = Table(spark, f"{output_dir}/raw").read().count()
    assert raw_row_count == len(run_sql(awkward_dir, f"FROM {DATED_UNLOCKS}"))


def test_backlog_is_split_into_batches_and_scratch_files_are_cleaned_up(
    spark, awkward_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    assert len(list(_write_micro_batches(awkward_dir, UNLOCKS.name, landing_dir))) == 3
    scratch_dir = Path(new_scratch_path(spark, "batch")).parent
    initial_paths = set(scratch_dir.glob("*"))
    unlocks_df = stream_table(spark, str(landing_dir), UNLOCKS.name, bytes_per_batch=1)
    result_df = consolidate_events(unlocks_df, UNLOCKS, output_dir).finish()
    assert result_df.count() == len(run_sql(awkward_dir, sql.STREAM_CONSOLIDATE_SQL))
    assert Table(spark, f"{output_dir}/raw").version().number == 3
    assert set(scratch_dir.glob("*")) == initial_paths


def test_sink_rejects_batches_from_different_checkpoint(spark, tmp_path):
    sink = Sink(Table(spark, str(tmp_path)))
    sink.take(spark.range(1), {"stream": "first", "batch_id": 5})
    with pytest.raises(RuntimeError, match="another checkpoint"):
        sink.take(spark.range(1), {"stream": "second", "batch_id": 0})
