"""Shared files as Python code in a task reaches them, through PyArrow's file systems."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

# Tasks receive this module's code itself, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SharedFolder:
    """A folder, given by a path that :func:`windrow.storage.files.qualified` has completed."""

    def __init__(self, qualified_path: str) -> None:
        # Hadoop leaves paths unescaped, and has a scheme of its own for S3.
        uri = quote(qualified_path, safe=":/@").replace("s3a://", "s3://", 1)
        self.file_system, self.path = FileSystem.from_uri(uri)

    def has(self, name: str = "") -> bool:
        """Whether there is a file or folder of this name, or without one the folder itself."""
        return (
            self.file_system.get_file_info(f"{self.path}/{name}").type
            != FileType.NotFound
        )

    def names(self, folder: str) -> list[str]:
        """The names of the finished files in a folder below this one, which may be missing."""
        selector = FileSelector(f"{self.path}/{folder}", allow_not_found=True)
        found = (entry.base_name for entry in self.file_system.get_file_info(selector))
        return [name for name in found if not name.startswith("_")]

    def open(self, name: str) -> pa.NativeFile:
        """A file for reading at any offset."""
        return self.file_system.open_input_file(f"{self.path}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file that appears under its name only when it is whole."""
        parent, _, own = f"{self.path}/{name}".rpartition("/")
        draft = f"{parent}/_{own}.{uuid.uuid4().hex}"
        self.file_system.create_dir(parent)
        with self.file_system.open_output_stream(draft, compression=None) as stream:
            yield stream
        self.file_system.move(draft, f"{parent}/{own}")
