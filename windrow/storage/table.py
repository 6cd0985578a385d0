"""A table stored as a plain directory of CSV or Parquet files, with staged writes.

Spark's overwrite mode deletes before it writes: a failed job loses the table, a job can't overwrite
the table it reads, and a partition with no new rows keeps its old ones. Data is therefore first
staged outside the table, in ``_windrow/NAME``. Publishing records a pending commit, moves the
replaced files to that directory, and moves the staged files into the table. The table path only
ever contains live data, so any tool can read it. Concurrent writers are not supported.
"""

from __future__ import annotations

import bisect
import itertools
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Literal, get_args

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from windrow.functions.values import value_counts
from windrow.session import run_concurrently
from windrow.storage import files
from windrow.storage.layouts import Layout, update_layouts, read_entries
from windrow.storage.small_partitions import write_small_partitions

WriteMode = Literal["replace", "append", "replace_partitions"]
CommitMetadata = Mapping[str, Any]

# Sentinel entry name that refers to the entire table directory.
WHOLE_TABLE = ""


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written to a staging directory but not yet published."""

    folder: str
    layout: Layout


@dataclass(frozen=True)
class Version:
    """A table commit: its metadata and the files or partitions it removed and added."""

    number: int = 0
    notes: CommitMetadata = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)
    layouts: list[Layout] = field(default_factory=list)
    staged: str = ""
    retired: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Table:
    """A table at ``path`` whose data files are written by :func:`files.write_files`.

    Partition overwrites apply to the first ``partition_by`` column. Its values must be valid in a
    directory name without escaping, such as numbers and dates.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    rebalance: bool = True
    gzip_csv: bool = False

    def beside(self, name: str) -> str:
        """Return a path in the table's sidecar directory, hidden from parent directory scans."""
        parent, slash, table_name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{slash}_windrow/{table_name}/{name}"

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default. Version 0 precedes any commit."""
        number = self._latest_number() if number is None else number
        return self._load(self._version_file(number)) if number else Version()

    def exists(self) -> bool:
        """Return whether any version has been published, even an empty one."""
        return files.exists(self.spark, self._version_file(1))

    def partitions(self) -> set[str]:
        """Return the values of the first partition column that have data, as strings."""
        return {
            name.partition("=")[2] for name in files.list_names(self.spark, self.path)
        }

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read all or selected partitions, using the merged schema of all partitions."""
        current = self.version()
        if files.exists(self.spark, self._version_file(current.number + 1, "pending")):
            raise RuntimeError(
                f"{self.path} is half published; its writer must recover() it"
            )
        if not current.number:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        if partitions is None and len(current.layouts) == 1:
            return current.layouts[0].read(self.spark, self.path)
        names = set(files.list_names(self.spark, self.path))
        selected = names if partitions is None else names & self.entry_names(partitions)
        return read_entries(
            self.spark, current.layouts, dict.fromkeys(selected, self.path)
        )

    def write(
        self,
        df: DataFrame,
        mode: WriteMode = "replace",
        notes: CommitMetadata | None = None,
    ) -> Table:
        """Stage and publish ``df`` in one step. Return the table to allow chaining."""
        self.publish(self.stage(df), mode, notes)
        return self

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Sequence[object],
        notes: CommitMetadata | None = None,
    ) -> dict[str, int]:
        """Overwrite the given partitions with ``df``, clearing those that receive no rows.

        Return row counts keyed by partition value as a string. Counts are observed during the write
        to avoid a second scan, and Spark does not double-count retried tasks.
        """
        row_counts = dict.fromkeys(map(str, partitions), 0)
        if self.rebalance:
            df = files.rebalance_for_write(df, self.partition_by)
        observation = Observation()
        counts_expr = value_counts(
            col(self.partition_by[0]).cast("string"), at_most=len(row_counts)
        )
        staged = replace(self, rebalance=False).stage(
            df.observe(observation, counts_expr.alias("sizes"))
        )
        observed_counts = dict(observation.get["sizes"])
        if unexpected := observed_counts.keys() - row_counts.keys():
            raise ValueError(
                f"{self.path} got rows for partitions not named: {sorted(unexpected)}"
            )
        self.publish(staged, "replace_partitions", notes, emptied=row_counts)
        return row_counts | observed_counts

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write ``df`` to a staging directory, invisible to readers until it is published."""
        folder = f"staged/{uuid.uuid4().hex[:16]}"
        self._write_files(df, self.beside(folder))
        return StagedWrite(
            folder, Layout(self.file_format, df.schema.toNullable().jsonValue())
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read staged data. The result is only valid until the data is published."""
        return staged.layout.read(self.spark, self.beside(staged.folder))

    def publish(
        self,
        staged: StagedWrite,
        mode: WriteMode = "replace",
        notes: CommitMetadata | None = None,
        emptied: Iterable[object] = (),
    ) -> None:
        """Commit staged data to the table, with ``notes`` as the commit metadata.

        ``replace_partitions`` mode overwrites the partitions present in the staged data, and also
        clears any ``emptied`` partitions that have no staged rows.
        """
        if mode not in get_args(WriteMode):
            raise ValueError(f"mode {mode!r} is not one of {get_args(WriteMode)}")
        current = self.recover().version()
        partition_by = list(self.partition_by)
        if not current.number and files.list_names(self.spark, self.path):
            raise ValueError(f"{self.path} holds files that weren't published to it")
        if mode == "replace":
            retired = [WHOLE_TABLE] * bool(current.number)
            added = [WHOLE_TABLE]
            layouts = [staged.layout]
        elif current.number and current.partition_by != partition_by:
            raise ValueError(f"{self.path} is partitioned by {current.partition_by}")
        else:
            is_same_layout_append = mode == "append" and current.layouts == [
                staged.layout
            ]
            existing = (
                set()
                if is_same_layout_append
                else set(files.list_names(self.spark, self.path))
            )
            added = files.list_names(self.spark, self.beside(staged.folder))
            replaced = (
                {*added, *self.entry_names(emptied)}
                if mode == "replace_partitions"
                else set()
            )
            retired = sorted(existing & replaced)
            layouts = update_layouts(
                current.layouts, existing, replaced, staged.layout, added
            )
        moves = staged.folder, retired, added
        version = Version(
            current.number + 1, dict(notes or {}), partition_by, layouts, *moves
        )
        pending_path = self._version_file(version.number, "pending")
        files.create_text(self.spark, pending_path, json.dumps(asdict(version)))
        self._carry_out(version)
        files.remove_working_folder(self.spark, self.beside(staged.folder))

    def recover(self) -> Table:
        """Complete an interrupted commit, if any. Writers should call this before reading."""
        pending_path = self._version_file(self._latest_number() + 1, "pending")
        if files.exists(self.spark, pending_path):
            self._carry_out(self._load(pending_path))
        return self

    def compact(self) -> None:
        """Compact the small files left by repeated appends, preserving rows and commit metadata."""
        current = self.recover().version()
        table = replace(self, partition_by=current.partition_by, rebalance=False)
        table.write(
            files.rebalance_for_write(self.read(), current.partition_by),
            notes=current.notes,
        )

    def entry_names(self, partitions: Iterable[object]) -> set[str]:
        """Return the directory names for the given partition values."""
        return {f"{self.partition_by[0]}={value}" for value in partitions}

    def _write_files(self, df: DataFrame, path: str) -> None:
        write_options = (
            self.file_format,
            self.partition_by,
            self.sort_by,
            self.rebalance,
            self.gzip_csv,
        )
        files.write_files(df, path, *write_options)

    def _carry_out(self, version: Version) -> None:
        """Apply a pending commit's file moves, skipping those already completed."""
        for name in version.retired:
            retired_path = self.beside(f"retired/{version.number}/{name}")
            if not files.exists(self.spark, retired_path):
                files.move(self.spark, f"{self.path}/{name}", retired_path)
        files.move(self.spark, self.beside(version.staged), self.path)
        pending_path = self._version_file(version.number, "pending")
        files.move(self.spark, pending_path, self._version_file(version.number))

    def _load(self, path: str) -> Version:
        payload = json.loads(files.read_text(self.spark, path))
        return Version(
            **{
                **payload,
                "layouts": [Layout(**layout) for layout in payload["layouts"]],
            }
        )

    def _version_file(self, number: int, extension: str = "json") -> str:
        return self.beside(f"versions/{number:012d}.{extension}")

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, since versions are contiguous from 1."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(number))

        upper_bound = next(
            filter(is_missing, (2**power for power in itertools.count()))
        )
        return bisect.bisect_left(range(1, upper_bound), True, key=is_missing)


class SmallPartitionsTable(Table):
    """A Parquet table with many small partitions, partitioned by a single integer column."""

    def _write_files(self, df: DataFrame, path: str) -> None:
        write_small_partitions(df, path, *self.partition_by)


def replace_tables(*writes: tuple[Table, DataFrame]) -> None:
    """Overwrite several tables, staging them concurrently and publishing once all are staged."""
    tables = [table for table, _ in writes]
    staged_writes = run_concurrently(
        tables[0].spark, lambda write: Table.stage(*write), writes
    )
    for table, staged in zip(tables, staged_writes):
        table.publish(staged)
