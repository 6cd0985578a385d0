"""Compute load windows arithmetically to avoid range joins when planning and assigning rows."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    floor,
    greatest,
    least,
    lit,
    month,
    trunc,
    when,
    year,
)

from windrow.functions.values import ColumnOrName, as_column, case_when

GRAINS = ("day", "week", "month")

# The start and end columns of a window. Both bounds are inclusive.
WINDOW_BOUNDS = ("window_start", "window_end")

# The column that identifies a window in the raw zone by its :attr:`DateRange.label`.
WINDOW_LABEL = "load_window"


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"the range {self.start} to {self.end} is reversed")

    @property
    def days(self) -> int:
        """The number of days, including both bounds."""
        return (self.end - self.start).days + 1

    @property
    def label(self) -> str:
        """Both ends as text that sorts by date, such as ``2024-01-01_2024-01-07``."""
        return f"{self.start}_{self.end}"

    @classmethod
    def from_label(cls, label: str) -> DateRange:
        """Parse a range from its :attr:`label`."""
        return cls(*map(date.fromisoformat, label.split("_")))

    @classmethod
    def around(cls, ranges: Collection[DateRange]) -> DateRange:
        """Return the smallest range that covers all of ``ranges``."""
        return cls(min(r.start for r in ranges), max(r.end for r in ranges))

    def after(self, watermark: date | None) -> DateRange | None:
        """Return the part of the range after ``watermark``, or ``None`` if nothing remains."""
        if watermark is None or watermark < self.start:
            return self
        return (
            DateRange(watermark + timedelta(days=1), self.end)
            if watermark < self.end
            else None
        )

    def grid(self, grain: str) -> WindowGrid:
        """Divide this range into consecutive windows of the given grain."""
        if grain not in GRAINS:
            raise ValueError(f"grain {grain!r} is not one of {GRAINS}")
        return WindowGrid(grain, lit(self.start), lit(self.end))


@dataclass(frozen=True)
class WindowGrid:
    """Tumbling windows over a date range, indexed from 0.

    ``grain`` is a grain name or a column of grain names. Weeks are seven-day periods aligned to
    ``start``, not to Monday. Months are calendar months. The first and last windows are clipped to
    the range.
    """

    grain: Column | str
    start: Column
    end: Column

    def index_of(self, day: ColumnOrName) -> Column:
        """Return the index of the window that contains ``day``."""
        day = as_column(day)
        offset = datediff(day, self.start)
        months = (year(day) - year(self.start)) * 12 + month(day) - month(self.start)
        weeks = floor(offset / 7).cast("int")
        return self._by_grain(day=offset, week=weeks, month=months)

    def size(self) -> Column:
        """Return the number of windows, or 0 for a reversed range."""
        return when(self.start <= self.end, self.index_of(self.end) + 1).otherwise(0)

    def bounds(self, index: ColumnOrName) -> dict[str, Column]:
        """Return ``window_start`` and ``window_end`` for the window at ``index``."""
        index = as_column(index)
        return {
            "window_start": greatest(self._opening(index), self.start),
            "window_end": least(date_sub(self._opening(index + 1), 1), self.end),
        }

    def _opening(self, index: Column) -> Column:
        return self._by_grain(
            day=date_add(self.start, index),
            week=date_add(self.start, index * 7),
            month=add_months(trunc(self.start, "month"), index),
        )

    def _by_grain(self, **cases: Column) -> Column:
        return (
            cases[self.grain]
            if isinstance(self.grain, str)
            else case_when(self.grain, cases)
        )


def bounds_from_label() -> dict[str, Column]:
    """Parse ``window_start`` and ``window_end`` from each row's window label."""
    label = col(WINDOW_LABEL)
    return {
        "window_start": label.substr(1, 10).cast("date"),
        "window_end": label.substr(12, 10).cast("date"),
    }


def is_ordered_window() -> Column:
    """Return true if ``window_start`` is on or before ``window_end``."""
    return col("window_start") <= col("window_end")


def must_split(row_count: ColumnOrName, threshold: Column | int | None) -> Column:
    """Return true for a multi-day window with at least ``threshold`` rows; false if it is unset."""
    reaches_threshold = coalesce(as_column(row_count) >= lit(threshold), lit(False))
    return reaches_threshold & (col("window_start") < col("window_end"))
