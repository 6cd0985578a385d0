"""Tests for date parsing, date range resolution and window planning."""

from __future__ import annotations

import itertools
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tests.awkward_tables import INVALID_DATES
from tests.helpers import make_df, jan, jan_range, collect_tuples
from windrow import DateRange
from windrow.curation.dates import format_date_columns, parse_date_columns
from windrow.functions.dates import market_date, parse_yyyymmdd
from windrow.functions.windows import WINDOW_BOUNDS, GRAINS, WindowGrid
from windrow.plans.ranges import validate_requests, resolve_range
from windrow.plans.volumes import (
    bisect_date_range,
    pack_days_into_windows,
    build_split_plan,
)
from windrow.plans.windows import explode_windows, tile
from windrow.sources.tables import SCHEMAS


def test_weekly_windows_align_to_range_start_and_clip_at_end(spark):
    assert collect_tuples(tile(spark, jan_range(3, 17), "week")) == [
        (jan(3), jan(9)),
        (jan(10), jan(16)),
        (jan(17), jan(17)),
    ]
    assert collect_tuples(tile(spark, jan_range(1, 10), "week")) == [
        (jan(1), jan(7)),
        (jan(8), jan(10)),
    ]


def test_monthly_windows_are_clipped_at_both_ends(spark):
    assert collect_tuples(
        tile(spark, DateRange(jan(15), date(2024, 3, 2)), "month")
    ) == [
        (jan(15), jan(31)),
        (date(2024, 2, 1), date(2024, 2, 29)),
        (date(2024, 3, 1), date(2024, 3, 2)),
    ]


def test_planned_windows_cover_range_and_match_grid_index(spark):
    rng = random.Random(1)
    starts = [date(2023, 12, 1) + timedelta(days=rng.randrange(100)) for _ in range(40)]
    ranges = [
        (start, start + timedelta(days=rng.randrange(-5, 100))) for start in starts
    ]
    ranges += [(date.min, date(1, 3, 1)), (date(9999, 11, 30), date.max)]
    cases = [
        (n, grain, *bounds)
        for n, (grain, bounds) in enumerate(itertools.product(GRAINS, ranges))
    ]

    expected = []
    for case_id, grain, start, end in cases:
        days = [start + timedelta(days=n) for n in range((end - start).days + 1)]
        window_keys = [
            {"day": n, "week": n // 7, "month": d.month}[grain]
            for n, d in enumerate(days)
        ]
        for _, group in itertools.groupby(
            zip(window_keys, days), key=lambda pair: pair[0]
        ):
            window_days = [day for _, day in group]
            expected.append((case_id, window_days[0], window_days[-1]))

    grid = WindowGrid(col("grain"), col("first"), col("last"))
    windows_df = explode_windows(
        make_df(spark, "n int, grain string, first date, last date", cases), grid
    )
    assert collect_tuples(windows_df, "n", *WINDOW_BOUNDS) == expected
    for bound in WINDOW_BOUNDS:
        assert windows_df.filter(grid.index_of(bound) != col("window_no") - 1).isEmpty()


@pytest.mark.parametrize(
    ("given", "start", "end"),
    [
        ({"end_date": "20240115", "years": 1}, date(2023, 1, 15), jan(15)),
        ({"end_date": "20240229", "years": 1}, date(2023, 2, 28), date(2024, 2, 29)),
        ({"end_date": "20240229", "years": 4}, date(2020, 2, 29), date(2024, 2, 29)),
        ({"end_date": "20240115", "years": 0}, jan(15), jan(15)),
        (
            {"start_date": "20240110", "end_date": "20240115", "years": 3},
            jan(10),
            jan(15),
        ),
        ({"start_date": "", "today": jan(20)}, date(2019, 1, 20), jan(20)),
    ],
)
def test_resolve_range_applies_defaults(spark, given, start, end):
    assert resolve_range(spark, **given) == DateRange(start, end)


@pytest.mark.parametrize(
    "given",
    [
        {"start_date": "20240116", "end_date": "20240115"},
        {"end_date": "2024-01-15"},
        {"start_date": "20230229"},
        {"years": -1},
        {"years": 5000},
    ],
)
def test_resolve_range_rejects_invalid_input(spark, given):
    with pytest.raises(ValueError):
        resolve_range(spark, **given)


def test_strict_validation_reports_invalid_request_id(spark):
    common_fields = {"dataset": "share_float", "submitted_at": datetime(2024, 1, 1)}
    requests = [
        {"request_id": 1, **common_fields},
        {"request_id": 2, "grain": "year", **common_fields},
    ]
    valid_df, mixed_df = (
        make_df(spark, SCHEMAS["load_requests"], requests[:n]) for n in (1, 2)
    )
    assert collect_tuples(
        validate_requests(valid_df, strict=True), "status", "grain"
    ) == [("ok", "week")]
    with pytest.raises(SparkRuntimeException, match="load request 2: bad_grain"):
        validate_requests(mixed_df, strict=True).select("range_start").collect()


def test_parse_yyyymmdd_accepts_only_valid_eight_digit_dates(spark):
    df = make_df(
        spark, "text string", [(text,) for text in [*INVALID_DATES, "20240229"]]
    )
    assert collect_tuples(df.select(parse_yyyymmdd("text")).dropna()) == [
        (date(2024, 2, 29),)
    ]


def test_date_parsing_and_formatting_round_trip(spark):
    rows = [
        (None,),
        ("00010101",),
        ("09991231",),
        ("15821010",),
        ("20240229",),
        ("99991231",),
    ]
    parsed_df = parse_date_columns(
        make_df(spark, "day string", rows), ["day"], strict=True
    )
    assert collect_tuples(format_date_columns(parsed_df, ["day"]), "day") == rows


def test_strict_date_parsing_raises_on_invalid_date(spark):
    df = make_df(spark, "n int, day string", [(1, ""), (2, "20230230")])
    with pytest.raises(SparkRuntimeException, match="20230230"):
        parse_date_columns(df, ["day"], strict=True).select("n").collect()


def test_market_date_rolls_over_at_1600_utc(spark):
    timestamps = [
        (datetime(2024, 1, 1, 15, 59, 59, 999999),),
        (datetime(2024, 1, 1, 16),),
    ]
    market_dates_df = make_df(spark, "at timestamp_ntz", timestamps).select(
        market_date("at")
    )
    assert collect_tuples(market_dates_df) == [(jan(1),), (jan(2),)]


def test_market_date_respects_historical_daylight_saving_time(spark):
    timestamps_df = make_df(spark, "at timestamp_ntz", [(datetime(1990, 7, 1, 15),)])
    assert collect_tuples(timestamps_df.select(market_date("at"))) == [
        (date(1990, 7, 2),)
    ]


def _make_daily_counts_df(spark, counts_by_day):
    return make_df(
        spark,
        "day date, row_count bigint",
        [(jan(d), n) for d, n in counts_by_day.items()],
    )


def test_month_at_threshold_splits_directly_into_daily_windows(spark):
    date_range = DateRange(jan(1), date(2024, 2, 29))
    plan = collect_tuples(
        build_split_plan(
            _make_daily_counts_df(spark, {9: 5}), date_range, "month", threshold=5
        ),
        *WINDOW_BOUNDS,
    )
    assert plan == [(jan(d), jan(d)) for d in range(1, 32)] + [
        (date(2024, 2, 1), date_range.end)
    ]


def test_bisection_assigns_extra_day_to_first_half(spark):
    assert collect_tuples(
        bisect_date_range(
            _make_daily_counts_df(spark, {3: 9, 5: 4}), jan_range(1, 5), threshold=5
        )
    ) == [
        (jan(1), jan(2), 2, 0, False),
        (jan(3), jan(3), 2, 9, True),
        (jan(4), jan(5), 1, 4, False),
    ]


def test_packing_puts_day_at_threshold_in_its_own_window(spark):
    assert collect_tuples(
        pack_days_into_windows(
            _make_daily_counts_df(spark, {2: 5, 4: 4, 6: 1}),
            jan_range(1, 7),
            threshold=5,
        )
    ) == [
        (1, jan(1), jan(1), 0, False),
        (2, jan(2), jan(2), 5, True),
        (3, jan(3), jan(5), 4, False),
        (4, jan(6), jan(7), 1, False),
    ]
