"""Helpers for running Python in Spark tasks and truncating DataFrame lineage."""

from __future__ import annotations

import functools
import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.session import (
    set_conf_if_missing,
    materialize,
    new_scratch_path,
    temporary_conf,
)
from windrow.storage.files import create_file, qualified

Columns = Sequence[pa.Array | np.ndarray | list]

# NumPy needs about 50 bytes of working memory per byte of text, so tasks process text in chunks.
MAX_CHUNK_BYTES = 1 << 19
MAX_CHUNK_ROWS = 1 << 10

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` to the shared scratch directory and let Spark delete its shuffle files."""
    with temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, label)


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's batches through ``func``, which yields columns for ``schema``."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # The Python worker stays alive while idle, so release memory that other tasks may need.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_text_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk (see :func:`pieces`) of a DataFrame with a ``text`` column."""
    return map_arrow_partitions(df, lambda batches: map(func, pieces(batches)), schema)


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``MAX_CHUNK_ROWS`` rows and about ``MAX_CHUNK_BYTES``.

    Rows are never split, so a chunk's text can exceed the byte limit by up to one row.
    """
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
        start = 0
        while start < len(batch):
            start_offset = end_offsets[start - 1] if start else 0
            stop = min(
                np.searchsorted(end_offsets, start_offset + MAX_CHUNK_BYTES) + 1,
                start + MAX_CHUNK_ROWS,
            )
            yield batch.slice(start, stop - start)
            start = stop


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers and limit the Arrow batch size."""
    set_conf_if_missing(spark, _MAX_BATCH_BYTES_CONF, "4m")
    _ship_package(spark)


@functools.cache
def _ship_package(spark: SparkSession) -> None:
    package = __package__.partition(".")[0]
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        # In local mode, workers can import the package directly from its location on disk.
        python_paths = str(Path(__file__).parents[2]), sc.environment.get("PYTHONPATH")
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, python_paths))
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        pending = [(package, resources.files(package))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = qualified(spark, f"{new_scratch_path(spark, 'code')}.zip")
    create_file(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
