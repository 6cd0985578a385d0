"""Import an output folder into a store, so that loads resume where the folder's loader stopped."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, isnotnull, lit

from windrow.datasets import Dataset, EventDataset, SnapshotDataset
from windrow.folders.listing import select_snapshot_files, select_window_files
from windrow.folders.parquet_records import UNREADABLE_FILE
from windrow.folders.records import read_records
from windrow.folders.state_files import check_watermarks
from windrow.functions.windows import WINDOW_BOUNDS, WINDOW_LABEL, is_ordered_window
from windrow.loads.commit import RunRows, commit_run, collect_outcomes
from windrow.loads.snapshots import store_snapshots
from windrow.loads.summary import RunSummary
from windrow.operators.union import SHARD_NO
from windrow.plans.manifest import LOADED
from windrow.sources.base import Snapshots
from windrow.storage.store import Store
from windrow.storage.table import Table

_log = logging.getLogger(__name__)


def adopt_folder(store: Store, files: DataFrame, dataset: Dataset) -> RunSummary:
    """Commit one folder's raw files for a dataset to a store as a regular load run.

    Later loads skip the imported windows or resume after the last one, and consolidation preserves
    the folder's record precedence. For a dimension, the latest snapshot becomes the curated table.
    Malformed records are written to ``quarantine/DATASET`` in the store. Unreadable files are
    skipped, so that a later load fetches their windows. Undeclared columns are kept as strings.

    The watermark is set to the end of the last window. A warning is logged if the folder's state
    file disagrees.
    """
    if isinstance(dataset, EventDataset):
        return _adopt_windows(store, files, dataset)
    return _adopt_snapshots(store, files, dataset)


def _adopt_windows(store: Store, files: DataFrame, dataset: EventDataset) -> RunSummary:
    if state := check_watermarks(files, dataset).filter(isnotnull("finding")).first():
        log_args = state.finding, state.last_end_date, state.last_file_end
        _log.warning(
            "%s: %s: the saved mark is %s and the files end on %s",
            dataset.name,
            *log_args,
        )
    window_files = select_window_files(files, [dataset]).filter(is_ordered_window())
    readable_windows, valid_df = _read_raw_files(
        store, window_files, dataset, WINDOW_BOUNDS
    )
    row_counts = valid_df.groupBy(*WINDOW_BOUNDS).agg(count("*").alias("rows_fetched"))
    window_counts = readable_windows.join(
        row_counts, list(WINDOW_BOUNDS), "left"
    ).fillna({"rows_fetched": 0})
    outcomes = collect_outcomes(window_counts.withColumn("status", lit(LOADED)))
    if not outcomes:
        return RunSummary(
            dataset.name, last_end_date=store.state(dataset).last_end_date
        )
    labelled_df = valid_df.withColumn(
        WINDOW_LABEL, concat_ws("_", *WINDOW_BOUNDS)
    ).drop(*WINDOW_BOUNDS)
    return commit_run(store, dataset, outcomes, RunRows(labelled_df))


def _adopt_snapshots(
    store: Store, files: DataFrame, dataset: SnapshotDataset
) -> RunSummary:
    readable_dates, valid_df = _read_raw_files(
        store, select_snapshot_files(files, dataset), dataset, ["run_date"]
    )
    run_dates = [run_date for (run_date,) in readable_dates.collect()]
    if not run_dates:
        return RunSummary(dataset.name)
    snapshots = Snapshots(run_dates, valid_df.withColumn(SHARD_NO, lit(1)))
    return store_snapshots(store, dataset, snapshots)


def _read_raw_files(
    store: Store, raw_files: DataFrame, dataset: Dataset, date_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Parse raw files and quarantine malformed records.

    Returns the distinct ``date_columns`` values of the readable files, and the valid records with
    those columns attached.
    """
    parsed = read_records(
        raw_files.select(*date_columns, "content"), dataset, undeclared=True
    ).parsed_once()
    Table(store.spark, f"{store.root}/quarantine/{dataset.name}").write(
        parsed.malformed, "append"
    )
    readable_df = parsed.lines.filter(~col("fault").eqNullSafe(UNREADABLE_FILE))
    valid_df = parsed.sound.withColumnRenamed("record_no", dataset.order[0])
    return readable_df.select(*date_columns).distinct(), valid_df
