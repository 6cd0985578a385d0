"""A DataFrame-backed source that reads all windows of a run in one scan instead of one job each."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit, when

from windrow.datasets import EventDataset, SnapshotDataset
from windrow.functions.dates import (
    format_yyyymmdd,
    market_date,
    market_midnight,
    market_today,
    utc_timestamp_lit,
)
from windrow.functions.windows import WINDOW_BOUNDS, WINDOW_LABEL, DateRange
from windrow.operators.intervals import explode_days
from windrow.operators.union import SHARD_NO, select_shards
from windrow.plans.manifest import LOADED, SKIPPED
from windrow.plans.volumes import (
    with_window_row_counts,
    count_rows_by_day,
    event_date_string,
    range_pushdown_filter,
)
from windrow.plans.windows import create_labelled_windows
from windrow.sources.base import EventFeed, Snapshots


@dataclass(frozen=True)
class TableSource:
    """A source that reads from a table, with no row limit.

    A dimension table may contain multiple pulls. By default only the latest is returned; with
    ``every_pull``, the latest pull of each market date is returned.
    """

    table: DataFrame
    every_pull: bool = False

    sizes_ahead = True

    def published_before(self, cutoff: datetime) -> TableSource:
        """Return the source filtered to rows published before a UTC timestamp."""
        return replace(
            self,
            table=self.table.filter(col("published_at") < utc_timestamp_lit(cutoff)),
        )

    def published_through(self, day: date) -> TableSource:
        """Return the source as of the end of a market day."""
        return self.published_before(market_midnight(day + timedelta(days=1)))

    def snapshots(self, dataset: SnapshotDataset) -> Snapshots:
        """Return the requested shards of the selected pulls.

        An empty table is treated as an empty pull dated today.
        """
        pull_col = dataset.pull_column
        pull_times_df = self.table.select(pull_col).distinct()
        pulls_df = pull_times_df.groupBy(market_date(pull_col).alias("run_date")).agg(
            F.max(pull_col).alias(pull_col)
        )
        if not self.every_pull:
            pulls_df = pulls_df.orderBy(desc("run_date")).limit(1)
        # Collects at most one row per calendar day. Literal timestamps allow predicate pushdown.
        selected_pulls = pulls_df.collect()
        in_selected_pull = col(pull_col).isin(
            [utc_timestamp_lit(pull[pull_col]) for pull in selected_pulls]
        )
        shards_df = select_shards(
            self.table.filter(in_selected_pull), dataset.shard_column, dataset.shards
        )
        return Snapshots(
            [pull.run_date for pull in selected_pulls] or [market_today()],
            shards_df.select(
                market_date(pull_col).alias("run_date"),
                SHARD_NO,
                *dataset.stored_columns,
            ),
        )

    def feed(self, dataset: EventDataset, date_range: DateRange) -> EventFeed:
        """Return a feed that resolves window requests from the table's daily row counts."""
        return _TableEventFeed(
            self.table, dataset, count_rows_by_day(self.table, dataset, date_range)
        )


@dataclass(frozen=True)
class _TableEventFeed:
    table: DataFrame
    dataset: EventDataset
    counts: DataFrame

    places_by_date = True

    def request(
        self, windows_df: DataFrame, stored_df: DataFrame | None = None
    ) -> DataFrame:
        counts_df = with_window_row_counts(windows_df, self.counts)
        status = lit(LOADED)
        if stored_df is not None:
            counts_df = counts_df.join(
                stored_df.withColumn("status", lit(SKIPPED)),
                list(WINDOW_BOUNDS),
                "left",
            )
            status = coalesce("status", status)
        outcome_cols = {
            "status": status,
            "rows_fetched": when(status == LOADED, col("row_count")),
        }
        return counts_df.withColumns(outcome_cols).select(*WINDOW_BOUNDS, *outcome_cols)

    def rows(self, windows: Sequence[DateRange]) -> DataFrame:
        # A rerun may be missing only a few windows, so limit the scan to the range covering them.
        range_filter = (
            range_pushdown_filter(self.dataset, DateRange.around(windows))
            if windows
            else lit(False)
        )
        # The broadcast has one row per day of each window, so the date range bounds its size. The
        # join assigns rows to windows and drops invalid or unrequested dates without a shuffle.
        days_df = explode_days(
            create_labelled_windows(self.table.sparkSession, windows).coalesce(1),
            *WINDOW_BOUNDS,
        )
        calendar_df = days_df.select(
            WINDOW_LABEL, format_yyyymmdd("day").alias("_day_text")
        )
        stored_cols = self.dataset.stored_columns
        events_df = self.table.filter(range_filter).select(
            event_date_string(self.dataset).alias("_day_text"), *stored_cols
        )
        return events_df.join(broadcast(calendar_df), "_day_text").select(
            WINDOW_LABEL, *stored_cols
        )

    def dirty_values(self, windows: Sequence[DateRange]) -> None:
        return None

    def calls(self) -> None:
        return None
