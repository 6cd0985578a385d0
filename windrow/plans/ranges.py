"""Validate load requests and resolve their date ranges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    assert_true,
    coalesce,
    col,
    format_string,
    isnull,
    lit,
    struct,
    when,
    year,
)

from windrow.datasets import EVENT_PRESETS
from windrow.functions.dates import day_count, market_date, market_today, parse_yyyymmdd
from windrow.functions.values import case_when, prevent_inlining
from windrow.functions.windows import GRAINS, DateRange

DEFAULT_LOOKBACK_YEARS = 5

STATUS_OK = "ok"


def fill_range_defaults(requests: DataFrame, today: Column) -> DataFrame:
    """Add ``range_start`` and ``range_end`` from ``start_date``, ``end_date`` and ``years``.

    The end defaults to ``today``. The start defaults to ``years`` before the end, with February 29
    clamped to 28 where needed. A bound is null if it can't be parsed or is outside years 1 to 9999.
    """
    end = when(col("end_date") != "", parse_yyyymmdd("end_date")).otherwise(today)
    years = coalesce("years", lit(DEFAULT_LOOKBACK_YEARS)).cast("bigint")
    default_start = when(
        (year("range_end") - years).between(1, 9999),
        add_months("range_end", (years * -12).try_cast("int")),
    )
    start = when(col("start_date") != "", parse_yyyymmdd("start_date")).otherwise(
        default_start
    )
    return requests.withColumn("range_end", end).withColumn("range_start", start)


def validate_requests(requests: DataFrame, strict: bool = False) -> DataFrame:
    """Add a ``status`` to each request, plus its range and ``day_count`` if the status is ``ok``.

    The error statuses, in order of precedence, are ``bad_dataset``, ``bad_grain``, ``bad_date`` and
    ``reversed``. With ``strict``, any of them fails the query. The end date defaults to the market
    date of ``submitted_at``, and ``grain`` defaults to the dataset's grain.
    """
    default_grain = case_when("dataset", {d.name: lit(d.grain) for d in EVENT_PRESETS})
    status = (
        when(default_grain.isNull(), "bad_dataset")
        .when(~col("grain").isin(*GRAINS), "bad_grain")
        .when(isnull("range_start") | isnull("range_end"), "bad_date")
        .when(col("range_start") > col("range_end"), "reversed")
        .otherwise(STATUS_OK)
    )
    resolved = fill_range_defaults(requests, market_date("submitted_at")).withColumn(
        "status", status
    )
    is_ok = col("status") == STATUS_OK
    if strict:
        error_message = format_string("load request %s: %s", "request_id", "status")
        resolved = resolved.filter(assert_true(is_ok, error_message).isNull())
    outcome = struct(
        "status",
        coalesce("grain", default_grain).alias("grain"),
        when(is_ok, col("range_start")).alias("range_start"),
        when(is_ok, col("range_end")).alias("range_end"),
        when(is_ok, day_count("range_start", "range_end")).alias("day_count"),
    )
    validated = resolved.withColumn("outcome", prevent_inlining(outcome))
    return validated.select(*requests.drop("grain").columns, "outcome.*")


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests, with range and grain defaults applied."""
    return validate_requests(requests).filter(col("status") == STATUS_OK).drop("status")


def resolve_range(
    spark: SparkSession,
    start_date: str | None = None,
    end_date: str | None = None,
    years: int | None = None,
    today: date | None = None,
) -> DateRange:
    """Resolve one run's range with :func:`fill_range_defaults`. Raise ``ValueError`` if invalid."""
    request = spark.sql("VALUES (1)").select(
        lit(start_date).cast("string").alias("start_date"),
        lit(end_date).cast("string").alias("end_date"),
        lit(years).cast("bigint").alias("years"),
    )
    resolved = fill_range_defaults(request, lit(today or market_today())).first()
    if resolved.range_start is None or resolved.range_end is None:
        raise ValueError(
            f"bad date in start={start_date!r}, end={end_date!r}, years={years!r}"
        )
    return DateRange(resolved.range_start, resolved.range_end)
