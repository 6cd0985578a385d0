"""Schema and format evolution: read a directory whose files differ in format or columns.

An *entry* is a direct child of the directory: a partition, or a file if it is unpartitioned.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from windrow.operators.union import union_by_name
from windrow.storage.files import read_files


@dataclass(frozen=True)
class Layout:
    """A file format and schema. A directory's last layout is the default for unlisted entries."""

    file_format: str
    schema: dict
    entries: list[str] = field(default_factory=list, compare=False)

    def read(
        self, spark: SparkSession, folder: str, entry_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a directory, or only the given entries in it."""
        schema = StructType.fromJson(self.schema)
        return read_files(spark, folder, schema, self.file_format, entry_names).select(
            *schema.names
        )


def read_entries(
    spark: SparkSession, layouts: Sequence[Layout], folder_by_entry: Mapping[str, str]
) -> DataFrame:
    """Read each entry from its mapped directory, merging the schemas of all layouts."""
    dfs = []
    for layout in _assign_entries(layouts, folder_by_entry):
        for folder in sorted({folder_by_entry[name] for name in layout.entries}) or [
            ""
        ]:
            entry_names = [
                name for name in layout.entries if folder_by_entry[name] == folder
            ]
            dfs.append(layout.read(spark, folder, entry_names))
    return union_by_name(dfs)


def update_layouts(
    layouts: Sequence[Layout],
    existing: set[str],
    removed: set[str],
    new_layout: Layout,
    added: Collection[str],
) -> list[Layout]:
    """Return the layouts after a write, dropping any that lost its last entry, with its columns."""
    layout_pairs = zip(
        _assign_entries(layouts, existing), _assign_entries(layouts, existing - removed)
    )
    retained = [
        after
        for before, after in layout_pairs
        if after != new_layout and (after.entries or not before.entries)
    ]
    if conflicts := {
        name for layout in retained for name in layout.entries
    }.intersection(added):
        raise ValueError(
            f"{sorted(conflicts)} would hold files of different formats or columns"
        )
    return [*retained, new_layout]


def _assign_entries(
    layouts: Sequence[Layout], entry_names: Collection[str]
) -> list[Layout]:
    """Return each layout with its entries set to the subset of ``entry_names`` that it covers."""
    entry_sets = [
        set(layout.entries).intersection(entry_names) for layout in layouts[:-1]
    ]
    entry_sets.append(set(entry_names).difference(*entry_sets))
    return [
        replace(layout, entries=sorted(entries))
        for layout, entries in zip(layouts, entry_sets)
    ]
