"""Import output folders in bulk and resume incremental loads from each folder's watermark.

A separate store per folder would need several Spark jobs per folder and one file per window.
Instead, all folders share the same tables, so each step runs a fixed number of jobs regardless of
the folder count. Any folder can be exported as a standalone :class:`Store`.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    format_string,
    greatest,
    isnotnull,
    lit,
    when,
)

from windrow.datasets import EventDataset
from windrow.folders.listing import detect_file_format, select_raw_files
from windrow.folders.merging import dedup_folder_records
from windrow.folders.parquet_records import UNREADABLE_FILE
from windrow.folders.records import RECORD_ORDER, read_records
from windrow.folders.state_files import check_watermarks
from windrow.functions.dates import format_yyyymmdd
from windrow.functions.values import empty_as_null
from windrow.functions.windows import (
    WINDOW_BOUNDS,
    DateRange,
    WindowGrid,
    is_ordered_window,
    must_split,
)
from windrow.loads.commit import bootstrap_store
from windrow.operators.dedup import keep_last
from windrow.operators.intervals import explode_days
from windrow.operators.skew import salted_join
from windrow.plans.manifest import (
    FAILED,
    LOADED,
    SPLIT,
    to_manifest_entries,
    has_status,
)
from windrow.plans.volumes import filter_dated_events
from windrow.plans.windows import explode_windows
from windrow.session import materialize, run_concurrently
from windrow.storage.store import Store
from windrow.storage.table import SmallPartitionsTable, Table

_log = logging.getLogger(__name__)

_WINDOW_KEY = ["folder_id", *WINDOW_BOUNDS]
_DAY_KEY = ["folder_id", "day"]
_ADOPTION_RUN_SEQ = 1


@dataclass(frozen=True)
class FolderStores:
    """Shared tables under ``root`` for one event dataset across many folders.

    The initial import (:meth:`adopt`) is the first run.
    """

    spark: SparkSession
    root: str
    dataset: EventDataset

    @property
    def raw(self) -> Table:
        """Raw records by run, with ``folder_id``, ``path``, window bounds and ``record_no``."""
        return self._zone(
            "raw", partition_by=["run_seq"], sort_by=["folder_id"], rebalance=False
        )

    @property
    def manifest(self) -> Table:
        """Load windows by run, with the folder ID as ``store_id``."""
        return self._zone("state", partition_by=["run_seq"], rebalance=False)

    @property
    def marks(self) -> Table:
        """Each folder's watermark and import findings. Publishing this table commits a run."""
        return self._zone("marks")

    @property
    def curated(self) -> Table:
        """Deduplicated records, with one partition per non-empty folder."""
        return self._zone("curated", SmallPartitionsTable, partition_by=["folder_id"])

    @property
    def quarantine(self) -> Table:
        """Malformed records from the imported files."""
        return self._zone("quarantine")

    def adopt(self, files: DataFrame) -> None:
        """Import every folder's watermark and raw files, including undeclared columns.

        Files without records also count as loaded windows. Corrupt state files, watermarks that
        do not match the files and headers missing key columns are recorded in :attr:`marks` and
        logged as warnings.
        """
        if self.marks.recover().exists():
            raise ValueError(f"{self.root} has adopted its folders already")
        is_window = col("kind") == "window"
        bounds = [
            when(is_window, col(f"{prefix}_date")) for prefix in ("first", "last")
        ]
        raw_files = select_raw_files(files, [self.dataset]).select(
            "folder_id", *bounds, "path", "content"
        )
        raw_files = raw_files.toDF(*_WINDOW_KEY, "path", "content")
        records = read_records(raw_files, self.dataset, undeclared=True).parsed_once()
        is_unreadable = bool_or(col("fault") == UNREADABLE_FILE)
        file_stats = records.lines.groupBy(*_WINDOW_KEY, "path", "key_columns").agg(
            when(is_unreadable, FAILED).otherwise(LOADED).alias("status"),
            count("record_no").alias("rows_fetched"),
            (count("record_no") - count("fault")).alias("rows_written"),
        )
        header_stats = file_stats.groupBy("folder_id").agg(
            bool_or(col("key_columns") > 0).alias("keyed"),
            count_if(col("key_columns") < len(self.dataset.key)).alias(
                "files_lacking_key"
            ),
        )
        watermarks = check_watermarks(files, self.dataset).join(
            header_stats, "folder_id", "left"
        )
        watermarks = watermarks.fillna({"keyed": False, "files_lacking_key": 0})
        self.quarantine.write(records.malformed)
        windows = file_stats.filter(isnotnull("window_start"))
        self._commit(
            _ADOPTION_RUN_SEQ,
            records.sound,
            windows,
            watermarks,
            detect_file_format(files),
        )
        self._warn()

    def resume(self, feed: DataFrame, date_range: DateRange) -> None:
        """Load the ``feed`` rows that fall within ``date_range`` and after their folder's watermark.

        Windows are planned, skipped and split as in :func:`load_events`. Empty strings are
        converted to null to match the imported files.
        """
        version = self.marks.recover().version()
        watermarks = self.marks.read()
        run_seq = version.number + 1
        file_format = version.notes["format"]
        start = greatest(lit(date_range.start), date_add("last_end_date", 1)).alias(
            "start"
        )
        start_dates = watermarks.select("folder_id", start)
        grid = WindowGrid(self.dataset.grain, col("start"), lit(date_range.end))

        events = filter_dated_events(feed, self.dataset, date_range)
        counts = events.groupBy(*_DAY_KEY).agg(count("*").alias("rows_fetched"))
        daily_counts = counts.join(start_dates, "folder_id").filter(
            col("day") >= col("start")
        )
        daily_counts = materialize(
            daily_counts.withColumns(grid.bounds(grid.index_of("day"))), "folder-days"
        )
        planned_windows = explode_windows(start_dates, grid).select(*_WINDOW_KEY)
        windows = materialize(
            self._decide(planned_windows, daily_counts), "folder-windows"
        )

        new_records = materialize(
            self._fetch(events, daily_counts, windows, file_format), "new-records"
        )
        written_counts = new_records.groupBy(*_WINDOW_KEY).agg(
            count("*").alias("rows_written")
        )
        progress = windows.groupBy("folder_id").agg(
            F.max("window_end").alias("reached"),
            bool_or(has_status(LOADED)).alias("grown"),
        )
        new_watermarks = watermarks.join(progress, "folder_id", "left").withColumns(
            {
                "last_end_date": coalesce("reached", "last_end_date"),
                "keyed": greatest("keyed", "grown"),
            }
        )
        window_stats = windows.join(written_counts, _WINDOW_KEY, "left")
        self._commit(
            run_seq,
            new_records,
            window_stats,
            new_watermarks.select(*watermarks.columns),
            file_format,
        )

    def consolidate(self) -> DataFrame:
        """Publish and return each folder's last record per key, ordered by path and position.

        ``origin`` is ``old`` for imported records and ``new`` for those loaded since. The result is
        materialized once and used for both the write and the return value, so downstream reads do
        not open one file per folder.
        """
        origin = when(col("run_seq") == _ADOPTION_RUN_SEQ, "old").otherwise("new")
        deduped_df = dedup_folder_records(
            self._committed(self.raw), self.marks.read(), self.dataset
        )
        curated_df = materialize(
            deduped_df.withColumn("origin", origin), "curated-records"
        )
        self.curated.write(curated_df)
        return curated_df

    def as_store(
        self, folder_id: int, root: str, file_format: str = "parquet"
    ) -> Store:
        """Copy one folder's windows, manifest and watermark into a new store at ``root``.

        A store cannot hold files whose names have no valid window. Records from those files that
        survive deduplication are assigned to a window at ``date.max``, so they keep precedence.
        """
        in_folder = col("folder_id") == folder_id
        watermark = self.marks.read().filter(in_folder)
        records = self._committed(self.raw).filter(in_folder)
        has_window = is_ordered_window().eqNullSafe(True)
        unwindowed_df = dedup_folder_records(records, watermark, self.dataset).filter(
            ~has_window
        )
        unwindowed_df = unwindowed_df.withColumns(
            dict.fromkeys(WINDOW_BOUNDS, lit(date.max))
        )
        records = (
            records.filter(has_window)
            .unionByName(unwindowed_df)
            .drop("folder_id", "path")
        )
        entries = self._committed(self.manifest).filter(col("store_id") == folder_id)
        return bootstrap_store(
            Store(self.spark, root, file_format, folder_id),
            self.dataset,
            records.withColumnRenamed("record_no", self.dataset.order[0]),
            entries,
            watermark.agg(F.max("last_end_date")).first()[0],
        )

    def _decide(self, planned_windows: DataFrame, daily_counts: DataFrame) -> DataFrame:
        """Assign a ``status`` to planned windows not yet loaded and to the days of split windows."""
        entries = self._committed(self.manifest).filter(has_status(LOADED))
        loaded = entries.select("store_id", *WINDOW_BOUNDS).toDF(*_WINDOW_KEY)
        day_bounds = dict.fromkeys(WINDOW_BOUNDS, col("day"))
        status = when(must_split("rows_fetched", self.dataset.split_threshold), SPLIT)

        def assign_status(windows: DataFrame, counts: DataFrame) -> DataFrame:
            totals = counts.groupBy(*_WINDOW_KEY).agg(
                F.sum("rows_fetched").alias("rows_fetched")
            )
            pending = windows.join(loaded, _WINDOW_KEY, "left_anti").join(
                totals, _WINDOW_KEY, "left"
            )
            return pending.fillna({"rows_fetched": 0}).withColumn(
                "status", status.otherwise(LOADED)
            )

        windows = assign_status(planned_windows, daily_counts)
        split_days = explode_days(
            windows.filter(has_status(SPLIT)), *WINDOW_BOUNDS
        ).withColumns(day_bounds)
        daily_windows = assign_status(
            split_days.select(*_WINDOW_KEY), daily_counts.withColumns(day_bounds)
        )
        return windows.unionByName(daily_windows)

    def _fetch(
        self,
        events: DataFrame,
        daily_counts: DataFrame,
        windows: DataFrame,
        file_format: str,
    ) -> DataFrame:
        """Return the last row per key in each loaded window, with the path its file would have."""
        dataset = self.dataset
        loaded = windows.filter(has_status(LOADED))
        candidates = daily_counts.unionByName(
            daily_counts.withColumns(dict.fromkeys(WINDOW_BOUNDS, col("day")))
        )
        window_days = (
            candidates.select(*_WINDOW_KEY, "day")
            .distinct()
            .join(loaded, _WINDOW_KEY, "left_semi")
        )
        df = events.select(*_DAY_KEY, *dataset.stored_columns)
        df = salted_join(df, window_days, _DAY_KEY, spread_by=dataset.order).drop("day")
        string_cols = [
            name for name in dataset.fields if dataset.type_of(name) == "string"
        ]
        df = df.withColumns({name: empty_as_null(name) for name in string_cols})
        key = [name for name in dataset.key if name in dataset.fields]
        path_template = f"raw/{dataset.name}/{dataset.name}_%s_%s.{file_format}"
        order_cols = format_string(
            path_template, *map(format_yyyymmdd, WINDOW_BOUNDS)
        ), col(dataset.order[0])
        deduped_df = keep_last(df, [*_WINDOW_KEY, *key], dataset.order)
        return deduped_df.withColumns(dict(zip(RECORD_ORDER, order_cols))).drop(
            *dataset.order
        )

    def _commit(
        self,
        run_seq: int,
        records: DataFrame,
        windows: DataFrame,
        watermarks: DataFrame,
        file_format: str,
    ) -> None:
        """Publish a run, overwriting output from any interrupted attempt. Publish watermarks last."""
        run_cols = {"run_seq": lit(run_seq).cast("bigint")}
        target_cols = {"store_id": col("folder_id"), "dataset": lit(self.dataset.name)}
        entries = to_manifest_entries(windows.withColumns(run_cols | target_cols))
        writes = [
            (self.raw, records.withColumns(run_cols)),
            (self.manifest, entries),
            (self.marks, watermarks),
        ]
        *staged_data, staged_watermarks = run_concurrently(
            self.spark, lambda write: Table.stage(*write), writes
        )
        for table, staged in zip((self.raw, self.manifest), staged_data):
            table.publish(staged, "replace_partitions", emptied=[run_seq])
        self.marks.publish(staged_watermarks, notes={"format": file_format})

    def _warn(self) -> None:
        missing_key = when(col("files_lacking_key") > 0, "files_lacking_key")
        findings = self.marks.read().select(
            explode(array("finding", missing_key)).alias("finding")
        )
        for finding, folder_count in sorted(
            findings.dropna().groupBy("finding").count().collect()
        ):
            _log.warning(
                "%d folder(s) with %s; see %s", folder_count, finding, self.marks.path
            )

    def _committed(self, table: Table) -> DataFrame:
        return table.recover().read(range(self.marks.version().number + 1))

    def _zone(
        self, name: str, table_cls: type[Table] = Table, **layout: object
    ) -> Table:
        return table_cls(
            self.spark, f"{self.root}/{name}/{self.dataset.name}", **layout
        )
