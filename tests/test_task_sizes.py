"""Tests that stages grouping by key use small tasks even when session parallelism is low.

The share unlock records are synthetic test data.
"""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from tests.helpers import make_arrow_table
from windrow import UNLOCKS, Store, publish_current
from windrow.sources.tables import SCHEMAS, read_table

_ROW_COUNT = 6000


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("unlocks")
    rows = [
        {
            "row_seq": n,
            "ts_code": f"{n % 5}.SZ",
            "float_date": "20240105",
            "holder_name": str(n * 2654435761 % 2**32),
            "float_share": 1.0,
            "published_at": datetime(2023 + n % 2, 6, 1),
        }
        for n in range(_ROW_COUNT)
    ]
    for name, table_rows in {"share_float": rows, "stock_basic": []}.items():
        table = make_arrow_table(SCHEMAS[name], table_rows)
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=500)
    return str(data_dir)


@pytest.fixture
def session(spark):
    """Return a session that defaults to a single scan partition and a single shuffle partition."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", "1")
    isolated_session.conf.set("spark.sql.files.minPartitionNum", "1")
    isolated_session.conf.set("spark.windrow.taskBytes", "12k")
    return isolated_session


def assert_stage_parallelism(session, count_rows, expected_count):
    """Assert the row count, and that at least two stages (scan and shuffle read) run 5+ tasks."""
    sc = session.sparkContext

    def get_next_stage_id():
        return sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId()).first()

    first_stage_id = get_next_stage_id()
    assert count_rows() == expected_count
    stages = map(
        sc.statusTracker().getStageInfo, range(first_stage_id, get_next_stage_id())
    )
    assert sum(stage.numCompletedTasks >= 5 for stage in stages if stage) >= 2


def test_publish_scales_task_count_with_input_size(session, tables, tmp_path):
    def publish_and_count():
        unlocks_df = read_table(session, tables, UNLOCKS.name)
        path = publish_current(
            Store(session, str(tmp_path), "parquet"), unlocks_df, UNLOCKS
        )
        return session.read.parquet(path).count()

    assert_stage_parallelism(session, publish_and_count, _ROW_COUNT)
