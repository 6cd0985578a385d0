"""Date helpers for the source's ``YYYYMMDD`` format and the market time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    convert_timezone,
    datediff,
    isnotnull,
    lit,
    replace,
    when,
)

from windrow.functions.values import ColumnOrName, as_column, prevent_inlining

MARKET_TIME_ZONE = "Asia/Shanghai"

# The zone last observed DST in 1991. Adding a fixed offset is 3x as fast as a time zone lookup.
_FIXED_OFFSET = timedelta(hours=8)
_FIXED_OFFSET_SINCE = datetime(1992, 1, 1)

_YYYYMMDD_PATTERN = r"\A(?!0000)[0-9]{8}\z"


def parse_yyyymmdd(text: ColumnOrName) -> Column:
    """Parse exactly eight ASCII digits as a ``YYYYMMDD`` date. Return null for anything else."""
    text = as_column(text)
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_YYYYMMDD_PATTERN), iso_date.try_cast("date"))


def format_yyyymmdd(day: ColumnOrName) -> Column:
    """Format a date as a ``YYYYMMDD`` string."""
    return replace(as_column(day).cast("string"), lit("-"))


def is_invalid_date(text: ColumnOrName) -> Column:
    """Return true for a non-null, non-empty string that is not a valid date."""
    text = as_column(text)
    return text.isNotNull() & (text != "") & parse_yyyymmdd(text).isNull()


def market_date(timestamp: ColumnOrName) -> Column:
    """Convert a UTC timestamp to the market's local date, regardless of the session time zone."""
    timestamp = as_column(timestamp)
    shifted = when(
        timestamp >= utc_timestamp_lit(_FIXED_OFFSET_SINCE),
        timestamp + lit(_FIXED_OFFSET),
    )
    converted = convert_timezone(lit("UTC"), lit(MARKET_TIME_ZONE), timestamp)
    return shifted.otherwise(converted).cast("date")


def market_midnight(day: date) -> datetime:
    """Return the start of ``day`` in the market time zone."""
    return datetime.combine(day, time(), ZoneInfo(MARKET_TIME_ZONE))


def market_today() -> date:
    """Return the current date in the market time zone."""
    return datetime.now(ZoneInfo(MARKET_TIME_ZONE)).date()


def utc_timestamp_lit(timestamp: datetime | None = None) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC, defaulting to the current time.

    The value is unaffected by the session time zone.
    """
    timestamp = timestamp or datetime.now(timezone.utc)
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_count(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``, inclusive."""
    return datediff(end, start) + 1


def filter_valid_dates(df: DataFrame, text: ColumnOrName, output_col: str) -> DataFrame:
    """Parse ``text`` as a date into ``output_col`` and drop rows without a valid date."""
    return df.withColumn(output_col, prevent_inlining(parse_yyyymmdd(text))).filter(
        isnotnull(output_col)
    )
