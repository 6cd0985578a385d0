"""Tests for paginated responses. The service and its malformed values are synthetic."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from tests.fake_service import FakeClock
from tests.helpers import jan_range, collect_tuples
from windrow import UNLOCKS, CallPolicy
from windrow.functions.windows import WINDOW_BOUNDS
from windrow.plans.windows import tile
from windrow.sources.client_source import build_window_requests
from windrow.sources.remote_scan import RemoteScan


def fetch(spark, log_dir, breaks):
    """Fetch a three-page response whose first ``breaks`` attempts fail after the first page."""
    remaining_failures = [breaks]

    def share_float(**_):
        for share in ("1", "--", "3"):
            yield pa.table({"float_share": [share]})
            if remaining_failures[0]:
                remaining_failures[0] -= 1
                raise ConnectionError("cut off")

    client = SimpleNamespace(share_float=share_float)
    policy = CallPolicy(clock=FakeClock, lanes=1)
    scan = RemoteScan(lambda: client, UNLOCKS, WINDOW_BOUNDS, str(log_dir), policy)
    return scan.fetch(build_window_requests(tile(spark, jan_range(1, 7), "week")))


def test_pages_are_written_incrementally_without_duplicates_on_retry(spark, tmp_path):
    result = fetch(spark, tmp_path, breaks=1)
    assert collect_tuples(
        result.outcomes(), "attempts", "rows_fetched", "dirty_values"
    ) == [(2, 3, 1)]
    assert collect_tuples(result.rows(), "position", "row.float_share") == [
        (1, 1.0),
        (2, None),
        (3, 3.0),
    ]
    (response_path,) = tmp_path.glob("*/answers/*")
    assert pq.read_metadata(response_path).num_row_groups == 3


def test_no_pages_are_persisted_when_all_attempts_fail(spark, tmp_path):
    result = fetch(spark, tmp_path, breaks=6)
    assert collect_tuples(result.outcomes(), "status", "attempts", "rows_fetched") == [
        ("failed", 6, None)
    ]
    assert not list(tmp_path.glob("*/answers/*"))
    assert result.rows().isEmpty()
