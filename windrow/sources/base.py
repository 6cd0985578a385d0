"""Interfaces that a data source must implement to be used in a load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from windrow.datasets import EventDataset, SnapshotDataset
from windrow.functions.windows import DateRange


class SourceError(RuntimeError):
    """Raised when a request fails on every attempt."""


@dataclass(frozen=True)
class Snapshots:
    """Full snapshots of a dimension table.

    Attributes:
        run_dates: The market dates of the pulls, including empty pulls.
        rows: The dataset's stored columns, with ``run_date`` and ``shard_no``.
        dirty: Values that failed type casting, with ``run_date``; ``None`` if not applicable.
    """

    run_dates: list[date]
    rows: DataFrame
    dirty: DataFrame | None = None


class EventFeed(Protocol):
    """Reads the events of one dataset during a single run.

    Attributes:
        places_by_date: Whether every row's event date is guaranteed to fall within its window.
    """

    places_by_date: bool

    def request(self, windows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
        """Request windows and return their bounds, ``status``, ``rows_fetched`` and any ``error``.

        Windows whose bounds are in ``stored`` are skipped. Windows after a failure may be omitted.
        """

    def rows(self, windows: Sequence[DateRange]) -> DataFrame:
        """Return the window label and stored columns of the rows in already requested windows."""

    def dirty_values(self, windows: Sequence[DateRange]) -> DataFrame | None:
        """Return values in these windows that failed type casting; ``None`` if not applicable."""

    def calls(self) -> DataFrame | None:
        """Return this feed's API call attempts by window; ``None`` if it uses no remote service."""


class Source(Protocol):
    """Provides dimensions as full snapshots and events by date window.

    Attributes:
        sizes_ahead: Whether window row counts are known without fetching the data, so that a run
            can request all of its windows at once and still commit them chunk by chunk.
    """

    sizes_ahead: bool

    def snapshots(self, dataset: SnapshotDataset) -> Snapshots:
        """Return the snapshots to store, at most one per market date."""

    def feed(self, dataset: EventDataset, span: DateRange) -> EventFeed:
        """Create the event feed for a run that will request windows within ``span``."""
