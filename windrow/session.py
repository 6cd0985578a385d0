"""Spark session setup, and the shared scratch directory that jobs use to truncate lineage."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from windrow.sizing import SMALL_ROW_GROUP_OPTIONS

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Runs and micro-batches repeat the same plans. These two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_MODE_CONF = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-Xms4g -Xmn2g -XX:+UseParallelGC -XX:MetaspaceSize=512m",
    "spark.ui.showConsoleProgress": "false",
    # Every sort and aggregation starts by zeroing a memory page, which is 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # Listing and opening files is cheap on a local disk, and checksum files are unnecessary.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. Master and resources are left to ``spark-submit``."""
    conf = {**_DEFAULT_CONF, **(settings or {})}
    return SparkSession.builder.appName("windrow").config(map=conf).getOrCreate()


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for local mode."""
    return get_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            **_LOCAL_MODE_CONF,
            **(settings or {}),
        }
    )


@contextmanager
def temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. Not thread-safe, as all threads see the change."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def set_conf_if_missing(spark: SparkSession, key: str, value: str) -> None:
    """Set a config for the rest of the session unless already set. Safe to call concurrently."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, func: Callable[[_Item], _Result], items: Collection[_Item]
) -> list[_Result]:
    """Apply ``func`` to a few independent items, one thread each, to make use of idle cores.

    Waits for all calls to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path that every executor can reach, below ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = _get_local_scratch_dir().name
    return f"{root.rstrip('/')}/windrow/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the scratch directory as Parquet and read it back, truncating its lineage.

    Unlike a cache, the files survive executor loss, and their size on disk tells Spark whether the
    table is small enough to broadcast.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_on_driver(df: DataFrame) -> DataFrame:
    """Collect a small DataFrame (one row per day or window) and recreate it from the driver."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema).coalesce(1)


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the per-process scratch directory for local mode, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="windrow-", ignore_cleanup_errors=True)
