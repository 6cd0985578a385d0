"""Predefined load jobs for the tables in a data directory.

Each job loads into a store at ``output_dir``, by default a new scratch directory, and returns the
result read back from it. Jobs that must preserve values exactly use Parquet, because CSV can't
distinguish empty strings from nulls.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from windrow.datasets import (
    COMPANIES,
    HISTORY_RANGE,
    OFFICERS,
    SECURITIES,
    UNLOCKS,
    Dataset,
    EventDataset,
)
from windrow.functions.windows import WINDOW_BOUNDS, DateRange
from windrow.loads.backfill import BackfillOptions, backfill
from windrow.loads.changes import changes_since
from windrow.loads.consolidate import consolidate
from windrow.loads.events import load_events
from windrow.loads.queue import SharedStores, run_queue
from windrow.loads.refresh import refresh
from windrow.loads.snapshots import load_snapshot
from windrow.loads.summary import summaries_to_df
from windrow.operators.union import union_by_name
from windrow.plans.ranges import resolve_range
from windrow.session import new_scratch_path
from windrow.sources.table_source import TableSource
from windrow.sources.tables import read_table
from windrow.storage.store import Store

_SIX_YEAR_BACKFILL = BackfillOptions(
    start_date="20190101", end_date="20241231", consolidate=True
)

_SHIFTED_HISTORY = DateRange(date(2019, 1, 4), date(2025, 3, 31))

# January 2 starts a weekly window of HISTORY_RANGE, so a reload aligns with the stored bounds.
_WEEKS_OF_2024 = DateRange(date(2024, 1, 2), HISTORY_RANGE.end)

_RUNS_WITH_GROWING_FIELDS = (
    (DateRange(date(2019, 1, 1), date(2022, 12, 31)), ()),
    (DateRange(date(2021, 6, 15), date(2024, 12, 31)), (*OFFICERS.fields, "gender")),
    (
        DateRange(date(2024, 3, 10), date(2025, 3, 31)),
        ("resume", "gender", *OFFICERS.fields[::-1]),
    ),
)

_USER_EVENTS_DATASET = EventDataset(
    name="events",
    columns={
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
    },
    key=("user_id", "event_type"),
    fields=("user_id", "event_type", "event_id", "value"),
    order=("event_id", "value"),
    date_column="ts",
    grain="week",
)


def backfill_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: BackfillOptions = _SIX_YEAR_BACKFILL,
    file_format: str = "csv",
    gzip_csv: bool = True,
) -> DataFrame:
    """Load both dimensions and six years of both event tables, consolidate, and return a summary.

    CSV files are gzipped unless ``gzip_csv`` is False, because every row is stored twice (raw and
    curated) and uncompressed CSV is ten times the size of Parquet.
    """
    store = replace(_open_store(spark, output_dir, file_format), gzip_csv=gzip_csv)
    sources = {
        d.name: _open_source(spark, data_dir, d) for d in options.chosen_datasets()
    }
    return summaries_to_df(spark, backfill(store, sources, options)).select(
        "dataset",
        "window_count",
        "row_count",
        "file_count",
        "curated_rows",
        "last_end_date",
    )


def securities_snapshot_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each day's last securities snapshot, and return the raw and curated zones."""
    store = _open_store(spark, output_dir)
    source = TableSource(read_table(spark, data_dir, SECURITIES.name), every_pull=True)
    load_snapshot(store, source, SECURITIES)
    zones = {"raw": store.raw(SECURITIES), "curated": store.curated(SECURITIES)}
    return union_by_name(
        table.read().select(lit(zone).alias("zone"), "run_date", *SECURITIES.fields)
        for zone, table in zones.items()
    )


def status_filtered_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    list_status: str = "L",
) -> DataFrame:
    """Publish the latest securities snapshot, filtered by status: L, D, P, or empty for all."""
    store = _open_store(spark, output_dir)
    options = BackfillOptions([SECURITIES.name], list_status=list_status)
    backfill(store, _open_source(spark, data_dir, SECURITIES), options)
    return store.curated(SECURITIES).read().select(*SECURITIES.fields)


def company_snapshot_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exchanges: Sequence[str] = COMPANIES.shards,
) -> DataFrame:
    """Publish the latest company profile snapshot. For duplicates, the last exchange listed wins."""
    store = _open_store(spark, output_dir)
    options = BackfillOptions([COMPANIES.name], exchanges=exchanges)
    backfill(store, _open_source(spark, data_dir, COMPANIES), options)
    return store.curated(COMPANIES).read().select("run_date", *COMPANIES.fields)


def managers_window_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end_date: str = "20250314",
) -> DataFrame:
    """Load officer announcements by month over the default lookback, and return the raw zone."""
    store = _open_store(spark, output_dir)
    date_range = resolve_range(spark, end_date=end_date)
    load_events(store, _open_source(spark, data_dir, OFFICERS), OFFICERS, date_range)
    return store.raw_windows(OFFICERS).drop("run_seq")


def unlocks_adaptive_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_range: DateRange = HISTORY_RANGE,
) -> DataFrame:
    """Load share unlocks by week, splitting oversized weeks into days, and return the raw zone."""
    store = _open_store(spark, output_dir)
    load_events(store, _open_source(spark, data_dir, UNLOCKS), UNLOCKS, date_range)
    return store.raw_windows(UNLOCKS).drop("run_seq")


def unlocks_consolidate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_at: datetime = datetime(2024, 1, 1),
    first_range: DateRange = _SHIFTED_HISTORY,
) -> DataFrame:
    """Consolidate two share-unlock loads whose weekly windows are misaligned.

    The first load reads the source as of ``first_load_at``, and the second reads all of it. For
    each key, the window with the later start takes precedence, regardless of which load wrote it.
    """
    store = _open_store(spark, output_dir)
    source = _open_source(spark, data_dir, UNLOCKS)
    unsplit_dataset = replace(UNLOCKS, split_threshold=None)
    load_events(
        store, source.published_before(first_load_at), unsplit_dataset, first_range
    )
    load_events(store, source, unsplit_dataset, HISTORY_RANGE)
    return _consolidate_and_read(store, UNLOCKS).drop("run_seq")


def custom_fields_consolidate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: Sequence[tuple[DateRange, Sequence[str]]] = _RUNS_WITH_GROWING_FIELDS,
) -> DataFrame:
    """Consolidate officer loads whose schema evolves between runs (added and reordered fields)."""
    store = _open_store(spark, output_dir)
    source = _open_source(spark, data_dir, OFFICERS)
    for date_range, fields in runs:
        load_events(store, source, OFFICERS.with_fields(fields), date_range)
    return _consolidate_and_read(store, OFFICERS).drop("run_seq")


def resume_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = (
        date(2021, 12, 15),
        date(2023, 6, 9),
        date(2024, 12, 31),
    ),
) -> DataFrame:
    """Load share unlocks incrementally. Each run resumes from the watermark, then consolidates.

    A run loads up to its run date and sees only the rows published by then. Late-arriving rows for
    days behind the watermark are therefore missing from the returned curated table.
    """
    store = _open_store(spark, output_dir)
    source = _open_source(spark, data_dir, UNLOCKS)
    for run_date in run_dates:
        date_range = DateRange(HISTORY_RANGE.start, run_date)
        load_events(
            store, source.published_through(run_date), UNLOCKS, date_range, resume=True
        )
        consolidate(store, UNLOCKS)
    return store.curated_events(UNLOCKS)


def force_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_at: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Load share unlocks as of ``first_load_at``, force a full reload, and consolidate.

    A week that is split only during the reload keeps its old window alongside the new daily ones.
    That stale window takes precedence over the week's first day, but not over the other days.
    """
    store = _open_store(spark, output_dir)
    source = _open_source(spark, data_dir, UNLOCKS)
    load_events(store, source.published_before(first_load_at), UNLOCKS, HISTORY_RANGE)
    load_events(store, source, UNLOCKS, HISTORY_RANGE, force=True)
    return _consolidate_and_read(store, UNLOCKS)


def stale_window_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_at: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Ingest late-arriving and corrected share unlocks by reloading only the affected windows.

    An empty store is first loaded with the source as of ``first_load_at``. Returns the stale
    windows, each with its previous row count and the current row count for its days.
    """
    store = _open_store(spark, output_dir)
    source = _open_source(spark, data_dir, UNLOCKS)
    if not store.raw(UNLOCKS).exists():
        load_events(
            store, source.published_before(first_load_at), UNLOCKS, HISTORY_RANGE
        )
    return refresh(store, source.table, UNLOCKS)


def reload_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_at: datetime = datetime(2024, 7, 1),
    date_range: DateRange = _WEEKS_OF_2024,
) -> DataFrame:
    """Force-reload a year of share unlocks, and return a change feed of added or corrected rows.

    An empty store is first loaded with the source as of ``first_load_at``. A consumer can apply the
    changes to its copy instead of rereading the whole curated table.
    """
    store = _open_store(spark, output_dir)
    source = _open_source(spark, data_dir, UNLOCKS)
    if not store.raw(UNLOCKS).exists():
        load_events(
            store, source.published_before(first_load_at), UNLOCKS, HISTORY_RANGE
        )
    bookmark = store.bookmark(UNLOCKS)
    load_events(store, source, UNLOCKS, date_range, force=True)
    return changes_since(store, UNLOCKS, bookmark)


def rerun_skip_stored(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end_dates: Sequence[date] = (
        date(2023, 6, 30),
        HISTORY_RANGE.end,
        HISTORY_RANGE.end,
    ),
) -> DataFrame:
    """Backfill share unlocks, extend the backfill, rerun it, and return a summary of each run."""
    store = _open_store(spark, output_dir)
    source = _open_source(spark, data_dir, UNLOCKS)
    summaries = [
        load_events(store, source, UNLOCKS, DateRange(HISTORY_RANGE.start, end))
        for end in end_dates
    ]
    return summaries_to_df(spark, summaries).select(
        "run_seq",
        "window_count",
        "file_count",
        "fetch_count",
        "row_count",
        "last_end_date",
    )


def keyless_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only share-unlock amounts. With no key, identical rows are deduplicated only per week."""
    store = _open_store(spark, output_dir)
    dataset = replace(UNLOCKS, split_threshold=None).with_fields(
        ["float_share", "float_ratio"]
    )
    load_events(store, _open_source(spark, data_dir, UNLOCKS), dataset, HISTORY_RANGE)
    first_row_seq = col("row_seq").alias("first_row_seq")
    return _consolidate_and_read(store, dataset).select(
        *WINDOW_BOUNDS, *dataset.fields, first_row_seq
    )


def custom_dataset_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_range: DateRange = DateRange(date(2024, 1, 3), date(2024, 1, 26)),
) -> DataFrame:
    """Load a custom (non-preset) dataset, and return each user's latest event of each type.

    A week containing at least a sixth of the table's rows is split into daily windows.
    """
    store = _open_store(spark, output_dir)
    source = _open_source(spark, data_dir, _USER_EVENTS_DATASET)
    dataset = replace(_USER_EVENTS_DATASET, split_threshold=source.table.count() // 6)
    load_events(store, source, dataset, date_range)
    return _consolidate_and_read(store, dataset).select(*dataset.fields, *WINDOW_BOUNDS)


def run_request_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all queued requests against their stores, which are initialized from the load manifest.

    Returns one row per request: whether it was valid, its date range, its window, file, split and
    row counts, and the resulting watermark.
    """
    stores = SharedStores(spark, output_dir or new_scratch_path(spark, "stores"))
    stores.adopt_history(read_table(spark, data_dir, "load_manifest"))
    tables = {d.name: read_table(spark, data_dir, d.name) for d in (OFFICERS, UNLOCKS)}
    return run_queue(stores, read_table(spark, data_dir, "load_requests"), tables)


def _open_store(
    spark: SparkSession, output_dir: str | None, file_format: str = "parquet"
) -> Store:
    return Store(spark, output_dir or new_scratch_path(spark, "store"), file_format)


def _open_source(spark: SparkSession, data_dir: str, dataset: Dataset) -> TableSource:
    return TableSource(read_table(spark, data_dir, dataset.name))


def _consolidate_and_read(store: Store, dataset: EventDataset) -> DataFrame:
    consolidate(store, dataset)
    return store.curated_events(dataset)
