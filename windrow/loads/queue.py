"""Process a queue of load requests for many stores in one batch.

The result is equivalent to running :func:`windrow.loads.events.load_events` for each request in
submission order, but the number of Spark jobs doesn't grow with the number of stores.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    isnull,
    lit,
    sequence,
    when,
    zeroifnull,
)

from windrow.datasets import EVENT_PRESETS, EventDataset
from windrow.functions.windows import WINDOW_BOUNDS, WindowGrid, must_split
from windrow.loads.by_day import keep_last_by_day
from windrow.loads.commit import bootstrap_store
from windrow.loads.queue_order import sequence_requests
from windrow.operators.dedup import keep_last
from windrow.operators.intervals import explode_days
from windrow.operators.skew import salted_join
from windrow.operators.union import union_by_name
from windrow.plans import manifest
from windrow.plans.manifest import (
    LOADED,
    RUN_KEY,
    SKIPPED,
    SPLIT,
    TARGET_KEY,
    has_status,
)
from windrow.plans.ranges import STATUS_OK, validate_requests
from windrow.plans.requests import preset_split_threshold, explode_request_windows
from windrow.plans.volumes import (
    with_window_row_counts,
    filter_dated_events,
    count_rows_by_day,
)
from windrow.session import materialize, run_concurrently
from windrow.storage.files import empty_dataframe
from windrow.storage.store import Store
from windrow.storage.table import Table
from windrow.storage.upsert import month_partition

_STORED_WINDOW_KEY = [*TARGET_KEY, *WINDOW_BOUNDS]
_MAX_WINDOW_DAYS = 31


@dataclass(frozen=True)
class SharedStores:
    """Shared storage under one ``root`` for stores that load from the same sources.

    Copying the rows for each store would scale as stores times rows. Instead, each pass over the
    queue writes each loaded day once, and a store's raw zone consists of the days referenced by its
    manifest entries. The result is the same because a preset's key includes its event date, so
    duplicates never span days.
    """

    spark: SparkSession
    root: str

    @property
    def reports(self) -> Table:
        """One row per processed request. Publishing a pass's rows here commits the pass."""
        return Table(
            self.spark,
            f"{self.root}/reports",
            partition_by=["pass_no"],
            rebalance=False,
        )

    @property
    def manifest(self) -> Table:
        """The manifest entries of all stores, partitioned by pass."""
        return Table(
            self.spark,
            f"{self.root}/manifest",
            partition_by=["pass_no"],
            rebalance=False,
        )

    @property
    def state(self) -> Table:
        """The watermark and counters for each store and dataset."""
        return Table(self.spark, f"{self.root}/state")

    def shared_rows(self, dataset: EventDataset) -> Table:
        """Return the dataset's shared raw table, partitioned by pass and month."""
        path = f"{self.root}/raw/{dataset.name}"
        return Table(self.spark, path, partition_by=["pass_no", "month"])

    def entries(self) -> DataFrame:
        """Return the manifest entries of all committed passes."""
        if not self.manifest.exists():
            return empty_dataframe(
                self.spark, f"{manifest.MANIFEST_SCHEMA}, pass_no int"
            )
        return self.manifest.read(range(self.reports.version().number + 1))

    def adopt_history(self, entries: DataFrame) -> None:
        """Import the manifest entries of external runs as pass 0, without copying their data."""
        _write_pass(self.manifest, entries, 0)

    def raw_windows(self, store_id: int, dataset: EventDataset) -> DataFrame:
        """Return one store's raw zone, with the same schema as :meth:`Store.raw_windows`."""
        is_target = (col("store_id") == store_id) & (col("dataset") == dataset.name)
        latest_entries = keep_last(
            self.entries().filter(is_target & has_status(LOADED)),
            WINDOW_BOUNDS,
            ["run_seq"],
        )
        days = explode_days(
            latest_entries.select("run_seq", *WINDOW_BOUNDS, "pass_no"), *WINDOW_BOUNDS
        )
        rows = self.shared_rows(dataset).read()
        joined = salted_join(rows, days, ["pass_no", "day"], spread_by=dataset.order)
        return joined.select("run_seq", *WINDOW_BOUNDS, *dataset.stored_columns)

    def as_store(self, store: Store, dataset: EventDataset) -> Store:
        """Bootstrap a new store from its ``store_id``'s shared data, for consolidation or export."""
        is_target = (col("store_id") == store.store_id) & (
            col("dataset") == dataset.name
        )
        watermark = (
            self.state.read().filter(is_target).agg(F.max("last_end_date")).first()[0]
        )
        rows = self.raw_windows(store.store_id, dataset)
        return bootstrap_store(
            store, dataset, rows, self.entries().filter(is_target), watermark
        )


def run_queue(
    stores: SharedStores, requests: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Process the requests not handled by an earlier pass and return one report row per request.

    Invalid requests are reported but not run. Data is published first, then the manifest and state,
    and the report last. A pass that fails before publishing its report can safely be retried.

    Args:
        tables: The source table of each event preset, keyed by name.
    """
    stores.manifest.recover()
    pass_no = stores.reports.recover().version().number + 1
    history = stores.entries()
    if stores.reports.exists():
        requests = requests.join(stores.reports.read(), "request_id", "left_anti")
    validated_requests = validate_requests(requests)

    inputs = {
        "day-counts": _day_counts_by_dataset(tables),
        "marks": manifest.compute_high_water_marks(history),
    }
    day_counts, watermarks = run_concurrently(
        stores.spark, lambda name: materialize(inputs[name], name), inputs
    )
    overflow_dates = materialize(_find_overflow_dates(day_counts), "filling-days")
    runs, windows = sequence_requests(
        validated_requests.filter(col("status") == STATUS_OK),
        history,
        watermarks,
        lambda runs: _assign_window_statuses(runs, history, overflow_dates),
    )

    windows_with_counts = _fetch_and_store(stores, tables, windows, day_counts, pass_no)
    entries = _write_pass(
        stores.manifest,
        manifest.to_manifest_entries(windows_with_counts, "request_id"),
        pass_no,
    )
    report = _build_report(validated_requests, runs, entries).withColumn(
        "pass_no", lit(pass_no)
    )
    staged = stores.reports.stage(report)
    stores.state.write(
        _update_watermarks(watermarks, stores.reports.read_staged(staged))
    )
    stores.reports.publish(staged, "append")
    return stores.reports.read([pass_no]).drop("pass_no")


def _day_counts_by_dataset(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        count_rows_by_day(tables[d.name], d).withColumn("dataset", lit(d.name))
        for d in EVENT_PRESETS
    )


def _find_overflow_dates(day_counts: DataFrame) -> DataFrame:
    """Find the earliest end date that overflows a window, if any, per dataset and ``window_start``."""
    earliest_start = date_sub("day", _MAX_WINDOW_DAYS - 1)
    candidates = day_counts.withColumn(
        "window_start", explode(sequence(earliest_start, "day"))
    )
    running_total = F.sum("row_count").over(
        Window.partitionBy("dataset", "window_start").orderBy("day")
    )
    window_end = greatest("day", date_add("window_start", 1))
    window_counts = candidates.withColumns(
        {"row_count": running_total, "window_end": window_end}
    )
    overflowing = window_counts.filter(
        must_split("row_count", preset_split_threshold())
    )
    return overflowing.groupBy("dataset", "window_start").agg(
        F.min("window_end").alias("full_from")
    )


def _assign_window_statuses(
    runs: DataFrame, history: DataFrame, overflow_dates: DataFrame
) -> DataFrame:
    """Assign a ``status`` to every window of every run.

    This pass never stores an overflowing window: it is split, unless an earlier pass stored it and
    the run is not forced. Any other window is loaded by the first run that requests it and by
    forced runs, and skipped otherwise.
    """
    planned = explode_request_windows(runs, "effective_start")
    planned = planned.select("request_id", *RUN_KEY, "force", *WINDOW_BOUNDS)
    # Safe to broadcast: at most one row per dataset and calendar day.
    planned = planned.join(
        broadcast(overflow_dates), ["dataset", "window_start"], "left"
    )
    is_full = (col("window_end") >= col("full_from")).eqNullSafe(True)
    planned = planned.withColumn("is_full", is_full).drop("full_from")

    stored_windows = manifest.get_stored_windows(history).select(
        *_STORED_WINDOW_KEY, lit(True).alias("stored")
    )
    should_split = col("force") | isnull("stored")
    parents = planned.filter("is_full").join(stored_windows, _STORED_WINDOW_KEY, "left")
    parents = parents.withColumn("status", when(should_split, SPLIT).otherwise(SKIPPED))

    days = explode_days(parents.filter(has_status(SPLIT)), *WINDOW_BOUNDS)
    days = days.withColumns(dict.fromkeys(WINDOW_BOUNDS, col("day"))).select(
        *planned.columns
    )
    leaves = (
        planned.filter(~col("is_full"))
        .unionByName(days)
        .join(stored_windows, _STORED_WINDOW_KEY, "left")
    )
    is_first = col("run_seq") == F.min("run_seq").over(
        Window.partitionBy(*_STORED_WINDOW_KEY)
    )
    should_load = col("force") | (is_first & isnull("stored"))
    leaves = leaves.withColumn("status", when(should_load, LOADED).otherwise(SKIPPED))
    return leaves.unionByName(parents).select(
        "request_id", *RUN_KEY, *WINDOW_BOUNDS, "status"
    )


def _fetch_and_store(
    stores: SharedStores,
    tables: Mapping[str, DataFrame],
    windows: DataFrame,
    day_counts: DataFrame,
    pass_no: int,
) -> DataFrame:
    """Write the pass's rows and return the windows with ``rows_fetched`` and ``rows_written``."""
    fetched_windows = (
        windows.filter(~has_status(SKIPPED))
        .select("dataset", *WINDOW_BOUNDS, "status")
        .distinct()
    )
    fetched_windows = materialize(fetched_windows, "fetched-windows")

    def write_dataset(dataset: EventDataset) -> tuple[str, DataFrame]:
        return dataset.name, _write_daily_rows(
            stores, dataset, tables[dataset.name], fetched_windows, pass_no
        )

    written_tables = dict(run_concurrently(stores.spark, write_dataset, EVENT_PRESETS))
    window_counts = with_window_row_counts(
        fetched_windows, day_counts
    ).withColumnRenamed("row_count", "rows_fetched")
    window_counts = with_window_row_counts(
        window_counts, _day_counts_by_dataset(written_tables)
    )
    window_counts = materialize(
        window_counts.withColumnRenamed("row_count", "rows_written"), "window-sizes"
    )
    return windows.join(window_counts, fetched_windows.columns, "left")


def _write_daily_rows(
    stores: SharedStores,
    dataset: EventDataset,
    source_df: DataFrame,
    fetched_windows: DataFrame,
    pass_no: int,
) -> DataFrame:
    """Write the latest row per key for each day loaded by any store, and read the result back."""
    loaded_windows = fetched_windows.filter(
        has_status(LOADED) & (col("dataset") == dataset.name)
    )
    calendar_days = (
        explode_days(loaded_windows, *WINDOW_BOUNDS).select("day").distinct()
    )
    rows = filter_dated_events(source_df, dataset).join(
        broadcast(calendar_days), "day", "left_semi"
    )
    rows = rows.select("day", *dataset.stored_columns)
    rows = keep_last_by_day(rows, dataset, dataset.key, dataset.order)
    rows_with_month = rows.withColumn("month", month_partition(col("day")))
    return _write_pass(
        replace(stores.shared_rows(dataset), rebalance=False), rows_with_month, pass_no
    )


def _write_pass(table: Table, df: DataFrame, pass_no: int) -> DataFrame:
    """Overwrite the pass's partition, including any rows from a failed attempt, and read it back."""
    staged = table.stage(df.withColumn("pass_no", lit(pass_no)))
    table.publish(staged, "replace_partitions", emptied=[pass_no])
    return table.read([pass_no])


def _update_watermarks(watermarks: DataFrame, report: DataFrame) -> DataFrame:
    """Upsert each store and dataset's watermark from its latest run that fetched a window.

    The state only counts a run's windows up to its watermark. Later windows were all skipped
    without being split, so their count can be derived from the run's window grid without reading
    the manifest.
    """
    grid = WindowGrid(col("grain"), col("effective_start"), col("range_end"))
    windows_after_watermark = grid.index_of("range_end") - grid.index_of(
        "last_end_date"
    )
    runs_with_fetches = report.filter(col("file_count") + col("split_count") > 0)
    updates = runs_with_fetches.withColumn(
        "window_count", col("window_count") - windows_after_watermark
    )
    existing = watermarks.drop("furthest_end")
    return keep_last(
        existing.unionByName(updates.select(*existing.columns)), TARGET_KEY, ["run_seq"]
    )


def _build_report(
    validated_requests: DataFrame, runs: DataFrame, entries: DataFrame
) -> DataFrame:
    counter_columns = ["window_count", "file_count", "split_count", "row_count"]
    totals = manifest.summarize_runs(entries, run=["request_id"])
    run_results = runs.select(
        "request_id", "run_seq", "grain", "effective_start", "last_end_date"
    )
    return (
        validated_requests.select("request_id", *TARGET_KEY, "status", "range_end")
        .join(run_results, "request_id", "left")
        .join(totals, "request_id", "left")
        .select(
            "request_id",
            *TARGET_KEY,
            *("status", "run_seq", "grain", "effective_start", "range_end"),
            *[zeroifnull(name).alias(name) for name in counter_columns],
            "last_end_date",
        )
    )
