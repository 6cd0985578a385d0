"""Tests that CSV compression preserves rows and reduces file size, using synthetic share unlocks."""

from __future__ import annotations

import csv
import gzip

import pyarrow.parquet as pq
import pytest

from tests.helpers import make_arrow_table, collect_tuples
from windrow import UNLOCKS, BackfillOptions
from windrow.loads.jobs import backfill_all
from windrow.sources.tables import SCHEMAS

_HOLDER_NAMES = [f'基金 "{n}",\r\n号' for n in range(2000)]
_FIRST_WEEK_OPTIONS = BackfillOptions(
    [UNLOCKS.name], "20240101", "20240107", consolidate=True
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write one unlock per holder, split evenly between the first two weeks of 2024."""
    data_dir = tmp_path_factory.mktemp("unlocks")
    rows = [
        (
            n,
            "1.SZ",
            "20231201",
            "20240103" if n < 1000 else "20240110",
            holder,
            "A",
            1.0,
            1.0,
            None,
        )
        for n, holder in enumerate(_HOLDER_NAMES)
    ]
    pq.write_table(
        make_arrow_table(SCHEMAS[UNLOCKS.name], rows), data_dir / "share_float.parquet"
    )
    return str(data_dir)


def test_full_backfill_compresses_raw_and_curated_csv(spark, tables, tmp_path):
    report_df = backfill_all(spark, tables, str(tmp_path), _FIRST_WEEK_OPTIONS)
    assert collect_tuples(report_df, "row_count", "file_count", "curated_rows") == [
        (1000, 1, 1000)
    ]
    for zone in ("raw", "curated"):
        holders = []
        compressed_size = 0
        uncompressed_size = 0
        for path in tmp_path.glob(f"{zone}/share_float/**/*.csv.gz"):
            with gzip.open(path, "rt", encoding="utf-8", newline="") as csv_file:
                holders += [
                    record["holder_name"] for record in csv.DictReader(csv_file)
                ]
            compressed_size += path.stat().st_size
            uncompressed_size += len(gzip.decompress(path.read_bytes()))
        assert sorted(holders) == sorted(_HOLDER_NAMES[:1000])
        assert compressed_size < uncompressed_size / 3
