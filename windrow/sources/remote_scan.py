"""Fetch rows for a DataFrame of requests through a caller-supplied API client.

The client has one method per dataset. Each method takes the request parameters and ``fields``
(comma-separated names) as keyword arguments, and returns a pandas DataFrame, an Arrow table, or
``None`` for no rows. For a large response it can return an iterator of such pages, which are
persisted as they arrive.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, lit, posexplode, row_number, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.datasets import Dataset
from windrow.plans.manifest import FAILED, LOADED
from windrow.session import materialize
from windrow.sources.calls import RequestWorker, CallPolicy
from windrow.storage.files import exists, empty_dataframe, qualified, read_files

_log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    "attempts int, backoff_seconds double, rows_fetched bigint, dirty_values bigint, error string, "
    "calls array<struct<started_at timestamp_ntz, latency_ms bigint, error string>>, file string"
)


@dataclass(frozen=True)
class FetchResult:
    """Outcomes and responses for a set of requests, identified by the ``key`` columns."""

    key: Sequence[str]
    _lines: DataFrame
    _answers: DataFrame

    def outcomes(self) -> DataFrame:
        """Return each request's status, attempts, backoff, row and dirty counts, and last error.

        ``file`` is the name of the request's file in the response log, if it got a response.
        """
        status = when(isnull("error"), LOADED).otherwise(FAILED)
        return self._lines.drop("calls").withColumn("status", status)

    def calls(self) -> DataFrame:
        """Return this fetch's attempts: key, 1-based ``attempt``, start time, latency and error."""
        calls_df = self._lines.select(
            *self.key, posexplode("calls").alias("index", "call")
        )
        return calls_df.select(*self.key, (col("index") + 1).alias("attempt"), "call.*")

    def rows(self, file_names: Collection[str] | None = None) -> DataFrame:
        """Return all logged rows: key, 1-based ``position`` in the response, ``row`` and ``dirty``.

        ``dirty`` holds the original strings of values that failed to cast and were set to null.
        If ``file_names`` is given, only those response files are read.
        """
        if file_names is None:
            return self._answers
        if not file_names:
            return self._answers.limit(0)
        return self._answers.where(col("_metadata.file_name").isin(*file_names))


@dataclass(frozen=True)
class RemoteScan:
    """Fetches one dataset from a remote service, caching responses in the ``log`` directory.

    A task checks the log before each call and persists the response under its request key before
    making the next. Task retries and scans restarted on the same log therefore skip completed
    requests, and Spark never calls the service to recompute a result.

    Attributes:
        connect: Client factory, called once per task. A connection error fails the current attempt.
        request_key: The columns that uniquely identify a request and determine request order.
    """

    connect: Callable[[], Any]
    dataset: Dataset
    request_key: Sequence[str]
    log: str
    policy: CallPolicy = CallPolicy()

    def fetch(
        self, requests_df: DataFrame, stop_on_failure: bool = False
    ) -> FetchResult:
        """Execute the requests that have no cached response.

        Args:
            requests_df: The key columns and ``parameters``, a map of client keyword arguments.
            stop_on_failure: Skip all later requests once one has exhausted its retries.
        """
        spark = requests_df.sparkSession
        key_cols = list(self.request_key)
        if spark.conf.get("spark.speculation", "false") == "true":
            _log.warning(
                "spark.speculation is on, so slow lanes may repeat their requests"
            )
        key_fields = requests_df.select(*key_cols).schema.toNullable()
        row_ddl = self.dataset.schema(self.dataset.fields)
        dirty_ddl = ", ".join(f"`{name}` string" for name in self.dataset.fields)
        response_ddl = (
            f"position bigint, row struct<{row_ddl}>, dirty struct<{dirty_ddl}>"
        )
        response_schema = StructType([*key_fields, *StructType.fromDDL(response_ddl)])
        outcome_schema = StructType([*key_fields, *StructType.fromDDL(_OUTCOME_SCHEMA)])
        # Key the cache by schema so that responses fetched for other fields are not reused.
        schema_hash = hashlib.sha256(response_schema.json().encode()).hexdigest()[:16]
        cache_dir = qualified(spark, f"{self.log}/{self.dataset.name}-{schema_hash}")

        # Cap concurrency: a lane waiting for a core would leave its share of the rate limit unused.
        num_lanes = min(self.policy.lanes, spark.sparkContext.defaultParallelism)
        worker = RequestWorker(
            connect=self.connect,
            method=self.dataset.name,
            policy=replace(self.policy, lanes=num_lanes),
            folder=cache_dir,
            fetch_id=uuid.uuid4().hex,
            stop_on_failure=stop_on_failure,
            answer_schema=to_arrow_schema(response_schema),
            outcome_schema=to_arrow_schema(outcome_schema),
        )
        # A single-partition window is safe here: the rate limit keeps the request count small.
        request_index = (
            row_number().over(Window.partitionBy(lit(0)).orderBy(*key_cols)) - 1
        )
        indexed_df = requests_df.dropDuplicates(key_cols).select(
            *key_cols, "parameters", request_index.alias("number")
        )
        partitioned_df = indexed_df.repartitionById(
            num_lanes, col("number") % num_lanes
        )
        outcomes_df = partitioned_df.sortWithinPartitions("number").mapInArrow(
            worker.answer_all, outcome_schema
        )
        outcomes_df = materialize(outcomes_df, "outcomes")
        responses_path = f"{cache_dir}/answers"
        if not exists(spark, responses_path):
            return FetchResult(
                key_cols, outcomes_df, empty_dataframe(spark, response_schema)
            )
        return FetchResult(
            key_cols, outcomes_df, read_files(spark, responses_path, response_schema)
        )
