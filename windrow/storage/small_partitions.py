"""Write a Parquet table with a large number of small partitions.

On a local or mounted disk, Spark's writer has tens of milliseconds of overhead per file, regardless
of size. It writes a checksum file, forks a process for each permission change unless the native
Hadoop library is available, and has the driver move partitions into place sequentially. Here Spark
still rebalances and sorts the rows, but tasks write directly to the output path with PyArrow.
"""

from __future__ import annotations

import functools
import itertools
import sys
import uuid
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from windrow.storage import files
from windrow.storage.task_files import SharedFolder

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_small_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write rows to a new folder, partitioned by a ``column`` of whole numbers.

    A small partition becomes one file and a hot one several. A failed job may leave some of its
    files, so ``path`` should be a staging folder. Other file systems get Spark's own writer.
    """
    spark = df.sparkSession
    qualified_path = files.qualified(spark, path)
    if not qualified_path.startswith("file:"):
        files.write_files(df, path, partition_by=[column])
        return
    rebalanced_df = files.rebalance_for_write(df, [column]).sortWithinPartitions(column)
    write_fn = functools.partial(
        _write_partition_files, qualified_path, column, uuid.uuid4().hex[:16]
    )
    rebalanced_df.mapInArrow(write_fn, "nothing int").collect()
    files.create_text(spark, f"{path}/_SUCCESS", "")


def _write_partition_files(
    path: str, column: str, write_id: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per partition. Task retries reuse file names, so rows are not duplicated."""
    folder = SharedFolder(path)
    file_name = f"part-{TaskContext.get().partitionId():05d}-{write_id}.zstd.parquet"
    for value, runs in itertools.groupby(
        _split_batches_by_value(batches, column), itemgetter(0)
    ):
        partition_batches = map(itemgetter(1), runs)
        first_batch = next(partition_batches)
        partition_dir = f"{column}={_NULL_PARTITION if value is None else value}"
        with (
            folder.create(f"{partition_dir}/{file_name}") as stream,
            pq.ParquetWriter(
                stream, first_batch.schema, compression="zstd", store_schema=False
            ) as writer,
        ):
            for batch in itertools.chain([first_batch], partition_batches):
                writer.write_batch(batch)
    return iter(())


def _split_batches_by_value(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int | None, pa.RecordBatch]]:
    """Yield ``(value, other columns)`` for each run of equal ``column`` values in each batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch[column])
        data_batch = batch.drop_columns([column])
        bounds = itertools.pairwise([0, *runs.run_ends.to_pylist()])
        for value, (start, end) in zip(runs.values.to_pylist(), bounds):
            yield value, data_batch[start:end]
