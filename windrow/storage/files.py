"""Round-trip-safe CSV and Parquet I/O, plus file system helpers for small metadata files."""

from __future__ import annotations

import functools
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from windrow.session import set_conf_if_missing, new_scratch_path
from windrow.sizing import SMALL_ROW_GROUP_OPTIONS

FORMATS = ("csv", "parquet")

# Standard CSV: quotes are escaped by doubling and backslashes are literal. An explicit line
# separator stops the parser from normalizing CR and CRLF inside quoted fields. Only empty strings
# don't round-trip: they are read back as null.
_CSV = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multiline CSV is not splittable, so file size determines the size of a read task.
        "maxRecordsPerFile": "1000000",
    },
    "parquet": {**SMALL_ROW_GROUP_OPTIONS, "compression": "zstd"},
}
# On CSV, the fastest level gives most of the compression of higher ones in a fraction of the time.
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_READ_OPTIONS = {
    "csv": {**_CSV, "multiLine": "true", "mode": "FAILFAST"},
    "parquet": {},
}

_HIDDEN = ("_", ".")

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SMALLEST_TASK = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    rebalance: bool = True,
    gzip_csv: bool = False,
) -> None:
    """Write rows to a directory that must not exist yet, sorting each file by ``sort_by``.

    Partitioned writes are rebalanced first: a small partition becomes one file, and a skewed one
    is split across tasks according to its size. Set ``rebalance=False`` to skip this shuffle when
    all rows belong to a single partition.

    With ``gzip_csv``, CSV files are compressed and named ``*.csv.gz``. Readers infer the codec from
    the extension, so a directory may mix plain and compressed files. Parquet is always compressed.
    """
    if partition_by and rebalance:
        rows = rebalance_for_write(rows, partition_by)
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    writer = rows.write.format(file_format).options(**_WRITE_OPTIONS[file_format])
    if gzip_csv and file_format == "csv":
        writer = writer.options(**_GZIP)
    (writer.partitionBy(*partition_by) if partition_by else writer).save(path)


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows for a partitioned write: one task per partition, several for a skewed one."""
    # Per-file overhead dominates for small partitions, so stop AQE coalescing them into one task.
    set_conf_if_missing(rows.sparkSession, _SMALLEST_TASK, "16k")
    return rows.hint("rebalance", *partition_by)


@contextmanager
def temporarily_materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` to a new scratch directory that is deleted when the context exits."""
    path = new_scratch_path(rows.sparkSession, label)
    try:
        write_files(rows, path)
        yield read_files(rows.sparkSession, path, rows.schema)
    finally:
        remove_working_folder(rows.sparkSession, path)


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Read a directory, or only the given ``folders`` under it, with an explicit schema."""
    if folders is not None and not folders:
        return empty_dataframe(spark, schema)
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS[file_format])
    )
    paths = [path] if folders is None else [f"{path}/{folder}" for folder in folders]
    paths = [escape_glob(p) for p in paths]
    # By default Spark launches a task per directory, which costs ten times as much as the listing.
    set_conf_if_missing(
        spark, _LISTING_TASKS, str(spark.sparkContext.defaultParallelism)
    )
    return reader.option("basePath", path).load(paths)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can recognize as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame([], struct_type).limit(0)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory if it still exists, merging into an existing target directory."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)

    def merge(src: Any, dst: Any) -> None:
        if fs.isDirectory(dst):
            for child in (status.getPath() for status in fs.listStatus(src)):
                if not (name := child.getName()).startswith(_HIDDEN):
                    merge(child, dst.suffix(f"/{name}"))
        elif not fs.rename(src, dst):
            raise OSError(f"{src} could not be moved to {dst}")

    if fs.exists(source_path):
        fs.mkdirs(target_path.getParent())
        merge(source_path, target_path)


def remove_working_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a uniquely named working directory that the caller has just created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return _get_jvm_class(spark, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )


def qualified(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and authority so it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file using :func:`create_file`."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(content))
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for any location that Spark can access."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@functools.cache
def _get_jvm_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, class_name)
