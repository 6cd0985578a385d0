"""Check random sequences of loads and consolidations against an in-memory reference store."""

from __future__ import annotations

import itertools
import random
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

import pytest

from tests.helpers import make_df, sort_rows, collect_tuples
from windrow import (
    DateRange,
    EventDataset,
    Store,
    TableSource,
    consolidate,
    load_events,
)
from windrow.functions.windows import WINDOW_BOUNDS, GRAINS
from windrow.loads.changes import changes_since
from windrow.plans.manifest import compute_high_water_marks

_DAYS = [date(2024, 1, 20) + timedelta(days=n) for n in range(70)]
_SPLIT_THRESHOLD = 12
_READINGS = EventDataset(
    name="readings",
    columns={
        "row_seq": "bigint",
        "code": "string",
        "on_date": "string",
        "value": "bigint",
    },
    key=("code", "on_date"),
    date_column="on_date",
    split_threshold=_SPLIT_THRESHOLD,
)


@dataclass
class ReferenceStore:
    """In-memory store that loads windows sequentially, saving its high-water mark and counters after each."""

    windows: dict[tuple[date, date], list[tuple]] = field(default_factory=dict)
    state: tuple = (None, 0, 0)

    def load(self, rows, days, grain, resume, force):
        """Load the given days and return the run's window, row and file counts."""
        days = [
            day
            for day in days
            if not (resume and self.state[0] and day <= self.state[0])
        ]
        window_key_by_grain = {
            "day": lambda day: day,
            "week": lambda day: (day - days[0]).days // 7,
            "month": lambda day: day.month,
        }
        window_count, row_counts = 0, []
        for _, group in itertools.groupby(days, window_key_by_grain[grain]):
            window = list(group)
            if (window[0], window[-1]) in self.windows and not force:
                window_count += 1
                continue
            should_split = len(_filter_by_days(rows, window)) >= _SPLIT_THRESHOLD
            for part in [[day] for day in window] if should_split else [window]:
                window_count += 1
                if force or (part[0], part[-1]) not in self.windows:
                    deduped = list(
                        {row[1:3]: row for row in _filter_by_days(rows, part)}.values()
                    )
                    self.windows[part[0], part[-1]] = deduped
                    row_counts.append(len(deduped))
            self.state = (window[-1], window_count, sum(row_counts))
        return window_count, sum(row_counts), len(row_counts)

    def curated(self, file_format):
        latest_by_key = {}
        for bounds, rows in sorted(self.windows.items()):
            for row_seq, code, on_date, value in sorted(rows):
                code = (code or None) if file_format == "csv" else code
                latest_by_key[code, on_date] = (*bounds, row_seq, code, on_date, value)
        return sort_rows(latest_by_key.values())


def _filter_by_days(rows, days):
    date_strings = {f"{day:%Y%m%d}" for day in days}
    return [row for row in rows if row[2] in date_strings]


def _expected_changes(before, after):
    old, new = ({row[3:5]: row[5] for row in curated} for curated in (before, after))
    changed_keys = [key for key in old.keys() & new if old[key] != new[key]]
    return sort_rows(
        [("added", *key, None, new[key]) for key in new.keys() - old]
        + [("removed", *key, old[key], None) for key in old.keys() - new]
        + [("changed", *key, old[key], new[key]) for key in changed_keys]
    )


def _generate_feed(rng):
    dates = [f"{day:%Y%m%d}" for day in _DAYS] + ["20240230", "20240205 ", "", None]
    codes = ["A", "B", "", None]
    return [
        (n, rng.choice(codes), rng.choice(dates), rng.choice([1, 2, None]))
        for n in range(110)
    ]


@pytest.mark.parametrize(
    ("seed", "file_format"), [(1, "parquet"), (2, "parquet"), (3, "csv")]
)
def test_random_load_history_matches_reference_store(
    spark, tmp_path, seed, file_format
):
    rng = random.Random(seed)
    store = Store(spark, str(tmp_path), file_format)
    reference = ReferenceStore()
    for _ in range(8):
        rows = _generate_feed(rng)
        dataset = replace(_READINGS, grain=rng.choice([*GRAINS, "week"]))
        days = _DAYS[rng.choice([0, 3, 14, 28, 42, 56]) :][
            : rng.choice([1, 10, 14, 28])
        ]
        load_options = {"resume": rng.random() < 0.3, "force": rng.random() < 0.3}
        source = TableSource(make_df(spark, dataset.schema(), rows))
        bookmark = store.bookmark(dataset)
        before = reference.curated(file_format)

        summary = load_events(
            store, source, dataset, DateRange(days[0], days[-1]), **load_options
        )
        expected = reference.load(rows, days, dataset.grain, **load_options)
        assert (summary.window_count, summary.row_count, summary.file_count) == expected
        state = store.state(dataset)
        assert (state.last_end_date, state.windows, state.rows) == reference.state

        assert consolidate(store, dataset) == len(reference.curated(file_format))
        curated = collect_tuples(
            store.curated_events(dataset), *WINDOW_BOUNDS, *dataset.stored_columns
        )
        assert curated == reference.curated(file_format)
        assert collect_tuples(
            changes_since(store, dataset, bookmark)
        ) == _expected_changes(before, curated)

    high_water_marks = compute_high_water_marks(store.entries(_READINGS))
    assert collect_tuples(
        high_water_marks, "last_end_date", "window_count", "row_count"
    ) == [reference.state]
