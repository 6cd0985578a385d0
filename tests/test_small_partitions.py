"""Tests that each per-folder table is written as one file. The folders and rows are synthetic."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.helpers import make_arrow_table, jan_range, collect_tuples
from windrow.folders import jobs
from windrow.sources.tables import SCHEMAS
from windrow.storage import files
from windrow.storage.small_partitions import _write_partition_files
from windrow.storage.table import SmallPartitionsTable

_FOLDER_IDS = range(40)


def test_resume_load_writes_one_file_per_folder_and_result_scans_few_files(
    spark, tmp_path
):
    existing_file = {
        "path": "raw/share_float/share_float_20240101_20240107.csv",
        "content": "ts_code,float_date,note\nA,20240103,first\nA,20240103,last\n",
    }
    new_row = {"row_seq": 1, "ts_code": "B", "float_date": "20240110"}
    for name, row in {"folder_files": existing_file, "folder_feed": new_row}.items():
        rows = [{"folder_id": folder_id, **row} for folder_id in _FOLDER_IDS]
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
        )

    result_df = jobs.folder_resume_load(
        spark, str(tmp_path), str(tmp_path / "out"), jan_range(1, 14)
    )
    expected = [
        (folder_id, *row)
        for folder_id in _FOLDER_IDS
        for row in (("A", "old"), ("B", "new"))
    ]
    assert collect_tuples(result_df, "folder_id", "ts_code", "origin") == expected
    assert len(result_df.inputFiles()) < len(_FOLDER_IDS) / 2
    for folder_id in _FOLDER_IDS:
        (path,) = (
            tmp_path / f"out/curated/share_float/folder_id={folder_id}"
        ).iterdir()
        stored_table = pq.ParquetFile(path).read(["ts_code", "note"]).sort_by("ts_code")
        assert stored_table.to_pydict() == {
            "ts_code": ["A", "B"],
            "note": ["last", None],
        }


@pytest.mark.parametrize("on_disk", [True, False])
def test_large_partition_null_partition_and_empty_table_round_trip(
    spark, tmp_path, monkeypatch, on_disk
):
    if not on_disk:
        monkeypatch.setattr(files, "qualified", lambda _, path: f"elsewhere://{path}")
    df = spark.range(30_000).selectExpr(
        "id",
        "if(id < 25000, -1, nullif(id % 7, 0)) AS owner",
        "date_add(DATE '2024-01-01', int(id % 9)) AS day",
        "get(array('', '号', null), int(id % 3)) AS text",
    )
    table = SmallPartitionsTable(
        spark, str(tmp_path / "a b%20"), partition_by=["owner"]
    )
    assert collect_tuples(table.write(df).read()) == collect_tuples(df)
    empty_df = table.write(df.limit(0)).read()
    assert empty_df.isEmpty() and empty_df.dtypes == df.dtypes


def test_task_retry_does_not_duplicate_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    batches = [
        pa.record_batch({"owner": [n, n + 1], "id": [2 * n, 2 * n + 1]}) for n in (0, 1)
    ]

    def fail_after_first_batch():
        yield batches[0]
        raise ConnectionError

    with pytest.raises(ConnectionError):
        _write_partition_files(
            f"file:{tmp_path}", "owner", "w", fail_after_first_batch()
        )
    _write_partition_files(f"file:{tmp_path}", "owner", "w", iter(batches))
    assert collect_tuples(spark.read.parquet(str(tmp_path))) == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 2),
    ]
