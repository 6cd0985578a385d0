"""The data store: the raw, curated and state zones that loads write to."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from windrow.datasets import Dataset, EventDataset
from windrow.functions.windows import WINDOW_BOUNDS, WINDOW_LABEL, bounds_from_label
from windrow.plans.manifest import CALL_LOG_SCHEMA, MANIFEST_SCHEMA
from windrow.storage.files import FORMATS, empty_dataframe
from windrow.storage.history import read_as_of
from windrow.storage.table import CommitMetadata, Table


@dataclass(frozen=True)
class LoadState:
    """An event dataset's latest run, its watermark, and the counters of the run that set it."""

    run_seq: int = 0
    last_end_date: date | None = None
    windows: int = 0
    rows: int = 0

    def to_notes(self) -> CommitMetadata:
        """Convert the state to JSON-serializable commit metadata."""
        return {
            **vars(self),
            "last_end_date": self.last_end_date and str(self.last_end_date),
        }

    @classmethod
    def from_notes(cls, metadata: CommitMetadata) -> LoadState:
        """Deserialize the output of :meth:`to_notes`. Empty metadata gives the initial state."""
        watermark = metadata.get("last_end_date")
        return cls(
            **{**metadata, "last_end_date": watermark and date.fromisoformat(watermark)}
        )


@dataclass(frozen=True)
class Store:
    """The storage zones under ``root``.

    - ``raw/DATASET``: one partition per window or snapshot date, deduplicated within each.
    - ``curated/DATASET``: one row per business key.
    - ``state/DATASET``: the manifest, with an entry per run and window, and the resume watermark.
    - ``calls/DATASET``: one row per attempt to fetch a window from a service.
    - ``dirty_values/DATASET``: response values that failed to cast, partitioned like raw.

    ``file_format`` applies to new raw and curated files; a store may contain both formats.
    ``store_id`` identifies the store when manifests from several stores are audited together.
    ``gzip_csv`` compresses new CSV files; a store may also contain uncompressed ones.
    """

    spark: SparkSession
    root: str
    file_format: str = "csv"
    store_id: int = 0
    gzip_csv: bool = False

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(f"format {self.file_format!r} is not one of {FORMATS}")

    def raw(self, dataset: Dataset) -> Table:
        """Return the dataset's raw table, partitioned by window or snapshot date."""
        partition_col = (
            WINDOW_LABEL if isinstance(dataset, EventDataset) else "run_date"
        )
        return self._rows_table("raw", dataset, partition_col)

    def curated(self, dataset: Dataset) -> Table:
        """Return the dataset's curated table of current records."""
        return self._rows_table("curated", dataset)

    def manifest(self, dataset: EventDataset) -> Table:
        """Return the manifest. Its commit metadata holds the load state, so both update atomically."""
        return Table(self.spark, f"{self.root}/state/{dataset.name}")

    def call_log(self, dataset: EventDataset) -> Table:
        """Return the dataset's service call log table."""
        return Table(self.spark, f"{self.root}/calls/{dataset.name}")

    def dirty_values(self, dataset: Dataset) -> Table:
        """Return the quarantine table of nulled values, with their row, column and original text."""
        path = f"{self.root}/dirty_values/{dataset.name}"
        return Table(self.spark, path, partition_by=self.raw(dataset).partition_by)

    def recover(self, dataset: EventDataset) -> None:
        """Complete any commit left unfinished by an interrupted run."""
        for table in (self.raw(dataset), self.manifest(dataset), self.curated(dataset)):
            table.recover()

    def state(self, dataset: EventDataset) -> LoadState:
        """Return the persisted load state."""
        return LoadState.from_notes(self.manifest(dataset).version().notes)

    def entries(self, dataset: EventDataset) -> DataFrame:
        """Read the manifest entries. The result is empty before the first run."""
        manifest = self.manifest(dataset)
        return (
            manifest.read()
            if manifest.exists()
            else empty_dataframe(self.spark, MANIFEST_SCHEMA)
        )

    def calls(self, dataset: EventDataset) -> DataFrame:
        """Read the call log. The result is empty before the first run against a service."""
        log = self.call_log(dataset)
        return (
            log.read() if log.exists() else empty_dataframe(self.spark, CALL_LOG_SCHEMA)
        )

    def bookmark(self, dataset: EventDataset) -> int:
        """Return the raw table's current version number, or 0 before the first load."""
        return self.raw(dataset).version().number

    def raw_windows(
        self,
        dataset: EventDataset,
        labels: Iterable[str] | None = None,
        as_of_version: int | None = None,
    ) -> DataFrame:
        """Read all or selected raw windows, with ``run_seq`` and window bounds.

        The result is empty if the raw table doesn't exist. Pass a :meth:`bookmark` as
        ``as_of_version`` to read the table as of that version.
        """
        raw_table = self.raw(dataset)
        if as_of_version != 0 and raw_table.exists():
            df = (
                raw_table.read(labels)
                if as_of_version is None
                else read_as_of(raw_table, as_of_version, labels)
            )
        else:
            stored_ddl = dataset.schema(dataset.stored_columns)
            df = empty_dataframe(
                self.spark, f"{stored_ddl}, run_seq bigint, {WINDOW_LABEL} string"
            )
        data_cols = df.drop("run_seq", WINDOW_LABEL).columns
        return df.withColumns(bounds_from_label()).select(
            "run_seq", *WINDOW_BOUNDS, *data_cols
        )

    def curated_events(self, dataset: EventDataset) -> DataFrame:
        """Read curated rows in the :meth:`raw_windows` schema; empty if none were published."""
        curated_table = self.curated(dataset)
        return (
            curated_table.read()
            if curated_table.exists()
            else self.raw_windows(dataset).limit(0)
        )

    def _rows_table(self, zone: str, dataset: Dataset, *partition_by: str) -> Table:
        path = f"{self.root}/{zone}/{dataset.name}"
        return Table(
            self.spark, path, self.file_format, [*partition_by], gzip_csv=self.gzip_csv
        )
