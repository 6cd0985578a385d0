"""Convert date columns between ``YYYYMMDD`` strings and dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, datediff, format_string, struct, to_json

from windrow.functions.dates import (
    format_yyyymmdd,
    is_invalid_date,
    market_date,
    parse_yyyymmdd,
)
from windrow.functions.values import concat_matching_labels


def parse_date_columns(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse ``YYYYMMDD`` string columns as dates, without trimming or correcting values.

    Nulls and empty strings become null. Any other invalid value also becomes null, and its column
    is listed in ``bad_columns``. With ``strict``, an invalid value fails the query instead.
    """
    bad_columns = concat_matching_labels(
        {name: is_invalid_date(name) for name in columns}
    )
    if strict:
        values_json = to_json(struct(*columns))
        error_message = format_string(
            "unreadable date in %s: %s", bad_columns, values_json
        )
        df = df.filter(assert_true(bad_columns.isNull(), error_message).isNull())
    return df.withColumns(
        {**{name: parse_yyyymmdd(name) for name in columns}, "bad_columns": bad_columns}
    )


def format_date_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format date columns as ``YYYYMMDD`` strings."""
    return df.withColumns({name: format_yyyymmdd(name) for name in columns})


def with_business_date(df: DataFrame, event_date_col: str) -> DataFrame:
    """Add the market date of ``published_at`` and its ``lag_days`` after a ``YYYYMMDD`` column."""
    dated_df = df.withColumn("business_date", market_date("published_at"))
    return dated_df.withColumn(
        "lag_days", datediff("business_date", parse_yyyymmdd(event_date_col))
    )
