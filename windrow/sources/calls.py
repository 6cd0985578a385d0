"""Executor-side logic of a remote scan: rate limiting, retries and response persistence."""

from __future__ import annotations

import functools
import hashlib
import json
import math
import sys
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle

from windrow.sources.responses import iter_pages, cast_response
from windrow.storage.task_files import SharedFolder

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ResponseWriteError(RuntimeError):
    """Raised when a response can't be saved. Fails the task, since it is not a service error."""


class Clock:
    """Wall-clock time source. Substitute a fake to simulate delays without sleeping."""

    def now(self) -> float:
        """Return the current time in seconds since the epoch."""
        return time.time()

    def sleep(self, seconds: float) -> None:
        """Block for the given number of seconds."""
        time.sleep(seconds)


@dataclass(frozen=True)
class CallPolicy:
    """Rate limit, retry and concurrency settings for calling a service.

    Attributes:
        calls_per_minute: Rate limit across all tasks, including retries. 0 or less disables it.
        attempts: Maximum attempts per request, including the first.
        base_delay: Backoff after the first failure, in seconds. Doubles with each further failure.
        max_delay: Maximum backoff between two attempts, in seconds.
        lanes: Maximum number of tasks calling concurrently, capped at the number of cores.
        clock: Factory for each task's clock.
    """

    calls_per_minute: float = 200
    attempts: int = 6
    base_delay: float = 2
    max_delay: float = 60
    lanes: int = 8
    clock: Callable[[], Clock] = Clock

    def __post_init__(self) -> None:
        for name in ("attempts", "lanes"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    @property
    def interval(self) -> float:
        """Seconds between consecutive calls at the maximum rate."""
        return 60 / self.calls_per_minute if self.calls_per_minute > 0 else 0.0

    @property
    def waits(self) -> list[float]:
        """Backoff delay before each retry, in seconds."""
        return [
            min(self.base_delay * 2**n, self.max_delay)
            for n in range(self.attempts - 1)
        ]


class CallAttempt(NamedTuple):
    """A single attempt's start time (microseconds since the epoch), latency and error, if any."""

    started_at: int
    latency_ms: int
    error: str | None


@dataclass(frozen=True)
class RequestOutcome:
    """The result of a request: either a response or the last attempt's error."""

    calls: list[CallAttempt]
    backoff_seconds: float
    response: Any = None
    error: str | None = None

    @property
    def attempts(self) -> int:
        """Number of attempts made."""
        return len(self.calls)


class RateLimiter:
    """Enforces one task's share of the global rate limit.

    Time is divided into slots of one call each, and lane ``i`` of ``n`` owns every ``n``-th slot.
    Slots are aligned to the wall clock, so the lanes stay within the limit without coordination,
    even across fetches and task retries.
    """

    def __init__(self, policy: CallPolicy, lane_index: int) -> None:
        self._policy = policy
        self._number = lane_index
        self._clock = policy.clock()
        self._next_slot = 0

    def ask(self, request: Callable[[], Any]) -> RequestOutcome:
        """Send a request, retrying with backoff until it succeeds or runs out of attempts."""
        calls, backoff_seconds = [], 0.0
        for delay in (0, *self._policy.waits):
            self._clock.sleep(delay)
            backoff_seconds += delay
            self._await_slot()
            response, call = self._attempt(request)
            calls.append(call)
            if call.error is None:
                break
        return RequestOutcome(calls, backoff_seconds, response, call.error)

    def _attempt(self, request: Callable[[], Any]) -> tuple[Any, CallAttempt]:
        started_at = self._clock.now()
        response = None
        error = None
        try:
            response = request()
        except ResponseWriteError:
            raise
        except Exception as exc:
            error = repr(exc)
        latency_ms = round((self._clock.now() - started_at) * 1000)
        return response, CallAttempt(round(started_at * 1e6), latency_ms, error)

    def _await_slot(self) -> None:
        interval = self._policy.interval
        if not interval:
            return
        now = self._clock.now()
        earliest_slot = max(math.ceil(now / interval), self._next_slot)
        slot = earliest_slot + (self._number - earliest_slot) % self._policy.lanes
        self._clock.sleep(max(slot * interval - now, 0))
        self._next_slot = slot + 1


@dataclass(frozen=True, kw_only=True)
class RequestWorker:
    """Processes the requests in one lane (partition) of a fetch.

    Under ``folder``, ``answers`` holds one Parquet file per successful request, with the outcome in
    its footer. ``failures/<fetch_id>`` holds a marker file per failed request, which signals the
    other lanes to skip later requests.
    """

    connect: Callable[[], Any]
    method: str
    policy: CallPolicy
    folder: str
    fetch_id: str
    stop_on_failure: bool
    answer_schema: pa.Schema
    outcome_schema: pa.Schema

    def answer_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one outcome row per processed request. Input must be in ascending ``number`` order."""
        rate_limiter = RateLimiter(self.policy, TaskContext.get().partitionId())
        response_log = SharedFolder(self.folder)
        get_client = functools.cache(self.connect)
        failures_dir = f"failures/{self.fetch_id}"
        for key in (request for batch in batches for request in batch.to_pylist()):
            request_number, parameters = key.pop("number"), dict(key.pop("parameters"))
            if self.stop_on_failure and any(
                int(name) < request_number for name in response_log.names(failures_dir)
            ):
                continue
            cache_key = json.dumps([key, parameters], sort_keys=True, default=str)
            filename = f"{hashlib.sha256(cache_key.encode()).hexdigest()}.parquet"
            name = f"answers/{filename}"
            if response_log.has(name):
                outcome = self._recall(response_log, name)
            else:
                outcome = self._ask(
                    rate_limiter, get_client, key, parameters, response_log, name
                )
                if outcome["error"] is not None and self.stop_on_failure:
                    with response_log.create(
                        f"{failures_dir}/{request_number}"
                    ) as stream:
                        stream.write(outcome["error"].encode())
            yield pa.RecordBatch.from_pylist(
                [key | outcome | {"file": filename}], self.outcome_schema
            )

    def _recall(self, response_log: SharedFolder, name: str) -> dict:
        """Load a saved outcome, including its calls only if the current fetch made them."""
        with response_log.open(name) as stream:
            footer = pq.read_metadata(stream).metadata
        outcome = json.loads(footer[b"outcome"])
        is_current_fetch = footer[b"fetch_id"].decode() == self.fetch_id
        return outcome | {
            "calls": [
                CallAttempt(*call) for call in outcome["calls"] if is_current_fetch
            ]
        }

    def _ask(
        self,
        rate_limiter: RateLimiter,
        get_client: Callable[[], Any],
        key: dict,
        parameters: dict,
        response_log: SharedFolder,
        name: str,
    ) -> dict:
        """Send a request, save the response as ``name`` on success, and return the outcome."""
        row_type = self.answer_schema.field("row").type
        request_kwargs = {
            **parameters,
            "fields": ",".join(field.name for field in row_type),
        }
        with closing(
            _ResponseWriter(response_log, name, key, self.answer_schema)
        ) as writer:
            result = rate_limiter.ask(
                lambda: writer.take(
                    getattr(get_client(), self.method)(**request_kwargs)
                )
            )
            error = result.error or writer.mismatch
            outcome = {
                "attempts": result.attempts,
                "backoff_seconds": result.backoff_seconds,
                "rows_fetched": None if error else writer.rows,
                "dirty_values": 0 if error else writer.dirty_values,
                "error": error,
                "calls": result.calls,
            }
            if error is None:
                writer.publish(
                    {"fetch_id": self.fetch_id, "outcome": json.dumps(outcome)}
                )
        return outcome


class _ResponseWriter:
    """Writes a response page by page to a temporary Parquet file, and renames it once complete."""

    def __init__(
        self, response_log: SharedFolder, name: str, key: dict, schema: pa.Schema
    ) -> None:
        self._files = response_log.file_system
        self._path = f"{response_log.path}/{name}"
        self._folder, _, filename = self._path.rpartition("/")
        self._draft = f"{self._folder}/_{filename}.{uuid.uuid4().hex}"
        self._key, self._schema = key, schema
        self._opened, self._writer = ExitStack(), None
        self.rows = 0
        self.dirty_values = 0
        self.mismatch = None

    def take(self, response: Any) -> None:
        """Write a response, discarding any pages left by a failed attempt."""
        self.close()
        self.rows, self.dirty_values = 0, 0
        for page in iter_pages(response):
            try:
                rows, dirty = cast_response(page, self._schema.field("row").type)
            except pa.ArrowException as exc:
                self.mismatch = repr(exc)
                return
            try:
                self._append(rows, dirty)
            except OSError as exc:
                raise ResponseWriteError(f"{self._path} could not be written") from exc

    def publish(self, footer: dict[str, str]) -> None:
        """Write the footer metadata, close the file and move it to its final path."""
        self._open().add_key_value_metadata(footer)
        self._opened.close()
        self._files.move(self._draft, self._path)
        self._writer = None

    def close(self) -> None:
        """Close the writer and delete the temporary file if it was not published."""
        self._opened.close()
        if self._writer is not None:
            self._files.delete_file(self._draft)
            self._writer = None

    def _append(self, rows: pa.Array, dirty: pa.Array) -> None:
        columns = {
            name: pa.repeat(pa.scalar(value, self._schema.field(name).type), len(rows))
            for name, value in self._key.items()
        }
        positions = self.rows + np.arange(1, len(rows) + 1)
        columns |= {"position": positions, "row": rows, "dirty": dirty}
        page = pa.table(columns, self._schema)
        is_dirty = functools.reduce(
            pc.or_, (raw_values.is_valid() for raw_values in dirty.flatten())
        )
        if is_dirty.true_count and is_dirty.false_count:
            # Put dirty rows in a separate row group so they can be read without scanning clean rows.
            self._open().write_table(page.filter(pc.invert(is_dirty)))
            page = page.filter(is_dirty)
        self._open().write_table(page)
        self.rows += len(rows)
        self.dirty_values += sum(
            len(raw_values) - raw_values.null_count for raw_values in dirty.flatten()
        )

    def _open(self) -> pq.ParquetWriter:
        if self._writer is None:
            self._files.create_dir(self._folder)
            stream = self._files.open_output_stream(self._draft, compression=None)
            self._opened.enter_context(stream)
            self._writer = self._opened.enter_context(
                pq.ParquetWriter(stream, self._schema)
            )
        return self._writer
