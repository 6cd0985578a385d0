"""Table history: partition changes between versions, and time travel reads."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from windrow.storage.files import list_names
from windrow.storage.layouts import read_entries
from windrow.storage.table import WHOLE_TABLE, Table, Version


def get_changed_partitions(
    table: Table, from_version: int, to_version: int
) -> set[str]:
    """Return the partitions that were added, replaced or emptied between two versions."""
    versions = _get_versions_between(table, from_version, to_version)
    return _parse_partition_values(
        name for version in versions for name in (*version.retired, *version.added)
    )


def get_appended_partitions(table: Table, from_version: int) -> set[str] | None:
    """Return the partitions added since a version, or ``None`` if changes weren't append-only."""
    baseline = table.version(from_version)
    current = table.version()
    versions = _get_versions_between(table, from_version, current.number)
    if baseline.layouts != current.layouts or any(
        version.retired for version in versions
    ):
        return None
    return _parse_partition_values(
        name for version in versions for name in version.added
    )


def get_partitions_as_of(table: Table, version_number: int) -> set[str]:
    """Return the non-empty partitions as of a version."""
    return _parse_partition_values(_resolve_folders_as_of(table, version_number))


def read_as_of(
    table: Table, version_number: int, partitions: Iterable[object] | None = None
) -> DataFrame:
    """Read all or selected partitions as of a version. Its retired files must not have expired."""
    folders = _resolve_folders_as_of(table, version_number)
    if partitions is not None:
        folders = {
            name: folders[name]
            for name in table.entry_names(partitions) & folders.keys()
        }
    return read_entries(table.spark, table.version(version_number).layouts, folders)


def list_retired_folders(table: Table, max_version: int | None = None) -> list[str]:
    """List retired directories for a retention job to expire, optionally up to ``max_version``."""
    version_numbers = sorted(map(int, list_names(table.spark, table.beside("retired"))))
    return [
        table.beside(f"retired/{n}")
        for n in version_numbers
        if max_version is None or n <= max_version
    ]


def _resolve_folders_as_of(table: Table, version_number: int) -> dict[str, str]:
    """Map a version's partitions to their current directories by undoing later commits."""
    folders = dict.fromkeys(list_names(table.spark, table.path), table.path)
    for version in reversed(
        _get_versions_between(table, version_number, table.version().number)
    ):
        if WHOLE_TABLE in version.added:
            raise ValueError(
                f"{table.path} was rewritten whole in version {version.number}"
            )
        folders = {name: folders[name] for name in folders.keys() - version.added}
        folders |= dict.fromkeys(
            version.retired, table.beside(f"retired/{version.number}")
        )
    return folders


def _get_versions_between(
    table: Table, from_version: int, to_version: int
) -> list[Version]:
    return [table.version(number) for number in range(from_version + 1, to_version + 1)]


def _parse_partition_values(names: Iterable[str]) -> set[str]:
    return {name.partition("=")[2] for name in names}
