"""Source backed by a remote service. A window's row count is known only after fetching it."""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    create_map,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
)

from windrow.datasets import Dataset, EventDataset, SnapshotDataset
from windrow.functions.dates import format_yyyymmdd, market_today
from windrow.functions.windows import WINDOW_BOUNDS, WINDOW_LABEL, DateRange
from windrow.operators.union import SHARD_NO, union_by_name
from windrow.plans.manifest import SKIPPED
from windrow.plans.windows import create_labelled_windows
from windrow.session import materialize_on_driver, new_scratch_path
from windrow.sources.base import EventFeed, Snapshots, SourceError
from windrow.sources.calls import CallPolicy
from windrow.sources.remote_scan import FetchResult, RemoteScan


@dataclass(frozen=True)
class ClientSource:
    """Calls a remote service from executors, subject to the limits in ``policy``.

    Attributes:
        connect: Factory for the client, which has one method per dataset. Event methods receive
            ``start_date`` and ``end_date`` as ``YYYYMMDD``; dimension methods receive the shard
            column, where an empty string means all shards.
        run_date: The date to store snapshots under. Defaults to the current market date.
        response_log: A directory that persists event responses across applications. A run
            restarted with the same directory sends only the requests with no saved response, so
            use a separate directory for each new run. Defaults to a new scratch directory.
    """

    spark: SparkSession
    connect: Callable[[], Any]
    policy: CallPolicy = CallPolicy()
    run_date: date | None = None
    response_log: str | None = None

    sizes_ahead = False

    def snapshots(self, dataset: SnapshotDataset) -> Snapshots:
        """Fetch one snapshot with a request per shard. Raises ``SourceError`` if any request fails."""
        shards = posexplode(lit(list(dataset.shards or ("",)))).alias("place", "shard")
        requests = self.spark.range(1, numPartitions=1).select(shards)
        requests = requests.select(
            (col("place") + 1).alias(SHARD_NO),
            create_map(lit(dataset.shard_column), "shard").alias("parameters"),
        )
        result = self._scan(dataset, [SHARD_NO]).fetch(requests, stop_on_failure=True)
        failure = result.outcomes().filter(isnotnull("error")).first()
        if failure:
            raise SourceError(
                f"{dataset.name}, shard {failure[SHARD_NO]}: {failure.error}"
            )
        run_date = self.run_date or market_today()
        metadata_columns = [lit(run_date).alias("run_date"), SHARD_NO]
        rows = result.rows().select(*metadata_columns, *_stored_columns(dataset))
        return Snapshots(
            [run_date],
            rows,
            _extract_dirty_values(result.rows(), dataset, metadata_columns),
        )

    def feed(self, dataset: EventDataset, span: DateRange) -> EventFeed:
        """Create a feed that persists each response before sending the next request."""
        return _ClientEventFeed(self._scan(dataset, WINDOW_BOUNDS, self.response_log))

    def _scan(
        self, dataset: Dataset, key_columns: Sequence[str], log_dir: str | None = None
    ) -> RemoteScan:
        log_dir = log_dir or new_scratch_path(self.spark, "responses")
        return RemoteScan(self.connect, dataset, key_columns, log_dir, self.policy)


def build_window_requests(windows: DataFrame) -> DataFrame:
    """Convert date windows into requests for :class:`RemoteScan`."""
    parameters = create_map(
        lit("start_date"),
        format_yyyymmdd("window_start"),
        lit("end_date"),
        format_yyyymmdd("window_end"),
    )
    return windows.select(*WINDOW_BOUNDS, parameters.alias("parameters"))


@dataclass(frozen=True)
class _ClientEventFeed:
    scan: RemoteScan
    fetches: list[FetchResult] = field(default_factory=list)
    outcomes: dict[DateRange, Row] = field(default_factory=dict)

    # The service decides which rows a window returns, so event dates may fall outside it.
    places_by_date = False

    def request(self, windows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
        if stored is None:
            return self._fetch(windows)
        skipped = stored.withColumn("status", lit(SKIPPED))
        with_status = materialize_on_driver(
            windows.select(*WINDOW_BOUNDS).join(skipped, list(WINDOW_BOUNDS), "left")
        )
        fetched = self._fetch(with_status.filter(isnull("status")))
        return union_by_name([fetched, with_status.filter(isnotnull("status"))])

    def rows(self, windows: Sequence[DateRange]) -> DataFrame:
        return self._received(windows).select(
            WINDOW_LABEL, *_stored_columns(self.scan.dataset)
        )

    def dirty_values(self, windows: Sequence[DateRange]) -> DataFrame:
        dirty_windows = [
            window for window in windows if self.outcomes[window].dirty_values
        ]
        return _extract_dirty_values(
            self._received(dirty_windows), self.scan.dataset, [WINDOW_LABEL]
        )

    def calls(self) -> DataFrame:
        return union_by_name(result.calls() for result in self.fetches)

    def _fetch(self, windows: DataFrame) -> DataFrame:
        """Fetch windows, excluding any that end on or after the end of a failed window."""
        if failed_end_dates := [
            outcome.window_end
            for outcome in self.outcomes.values()
            if outcome.error is not None
        ]:
            windows = windows.filter(col("window_end") < min(failed_end_dates))
        self.fetches.append(
            self.scan.fetch(build_window_requests(windows), stop_on_failure=True)
        )
        outcome_columns = ("status", "rows_fetched", "error", "dirty_values")
        outcome_table = (
            self.fetches[-1]
            .outcomes()
            .select(*WINDOW_BOUNDS, *outcome_columns, "file")
            .toArrow()
        )
        for record in outcome_table.to_pylist():
            self.outcomes[DateRange(record["window_start"], record["window_end"])] = (
                Row(**record)
            )
        return (
            windows.sparkSession.createDataFrame(outcome_table).drop("file").coalesce(1)
        )

    def _received(self, windows: Sequence[DateRange]) -> DataFrame:
        """Read only these windows' responses. The log also holds others, such as split windows."""
        rows = self.fetches[-1].rows([self.outcomes[window].file for window in windows])
        # Safe to broadcast: one row per window of the run, so the date range bounds its size.
        return rows.join(
            broadcast(create_labelled_windows(rows.sparkSession, windows)),
            list(WINDOW_BOUNDS),
        )


def _extract_dirty_values(
    responses: DataFrame, dataset: Dataset, metadata_columns: list[Column | str]
) -> DataFrame:
    """Return one row per failed cast, with ``position``, ``row``, ``column`` and ``text``."""
    non_string_fields = [
        name for name in dataset.fields if dataset.type_of(name) != "string"
    ]
    raw_value_structs = [
        struct(lit(name).alias("column"), col("dirty")[name].alias("text"))
        for name in non_string_fields
    ]
    pairs = array(*raw_value_structs).cast(
        "array<struct<column: string, text: string>>"
    )
    dirty_pairs = F.filter(pairs, lambda pair: pair["text"].isNotNull())
    # This predicate is pushed down to the scan, which then skips row groups with only clean rows.
    dirty_conditions = (col("dirty")[name].isNotNull() for name in non_string_fields)
    dirty_rows = responses.filter(
        functools.reduce(operator.or_, dirty_conditions, lit(False))
    )
    return dirty_rows.select(*metadata_columns, "position", "row", inline(dirty_pairs))


def _stored_columns(dataset: Dataset) -> list[Column]:
    """Return the stored columns, using the response position for unrequested ordering columns."""
    return [
        (col("row")[name] if name in dataset.fields else col("position")).alias(name)
        for name in dataset.stored_columns
    ]
