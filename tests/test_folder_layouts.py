"""Tests that many small input folders don't produce many small output files, using synthetic data."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.helpers import make_arrow_table, collect_tuples
from windrow.folders import jobs
from windrow.sources.tables import SCHEMAS

_FOLDER_IDS = range(40)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("folders")
    file_template = {
        "path": "raw/share_float/share_float_20240101_20240107.csv",
        "content": "ts_code,float_date,float_share\nA,20240103,1\nA,20240103,2\nB,,4\n",
    }
    files = [
        {"folder_id": folder_id, **file_template} for folder_id in reversed(_FOLDER_IDS)
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS["folder_files"], files),
        data_dir / "folder_files.parquet",
    )
    return str(data_dir)


def read_record_positions(path):
    rows = pq.ParquetFile(path).read().to_pylist()
    return [(row["folder_id"], row["record_no"]) for row in rows]


def test_conversion_writes_folders_to_single_sorted_file(spark, tables, tmp_path):
    report_df = jobs.folder_to_parquet(spark, tables, str(tmp_path))
    totals = collect_tuples(report_df, "folder_id", "rows_written", "share_total")
    assert totals == [(folder_id, 3, 7.0) for folder_id in _FOLDER_IDS]
    (path,) = tmp_path.glob("raw/**/*.parquet")
    assert read_record_positions(path) == [
        (folder_id, record_no) for folder_id in _FOLDER_IDS for record_no in (1, 2, 3)
    ]


def test_compaction_writes_one_file_per_month_and_separates_undated_rows(
    spark, tables, tmp_path
):
    assert jobs.raw_zone_compaction(spark, tables, str(tmp_path)).count() == 2 * len(
        _FOLDER_IDS
    )
    dated_path, undated_path = sorted(tmp_path.glob("compacted/**/*.parquet"))
    assert read_record_positions(dated_path) == [
        (folder_id, 2) for folder_id in _FOLDER_IDS
    ]
    assert read_record_positions(undated_path) == [
        (folder_id, 3) for folder_id in _FOLDER_IDS
    ]
