"""Scale the partition count with the input size to keep per-task memory bounded."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

# Session config for the maximum input file bytes that one task may group or sort.
TASK_BYTES_KEY = "spark.windrow.taskBytes"

# A Parquet row group can't be split across tasks, so keep row groups below the per-task limit.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 << 20)}

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_conf_lock = threading.Lock()


def tune_partition_sizes(df: DataFrame) -> DataFrame:
    """Tune the session's partition sizes for grouping ``df`` by a nearly unique key; return ``df``.

    Such a task holds its entire input in memory, at roughly 20 times its Parquet size. Scans
    therefore use smaller splits than Spark's default, and the initial shuffle partition count scales
    with the input. Adaptive query execution coalesces any partitions that turn out small.

    The settings are not restored, because plans execute lazily. They only ever change towards
    smaller tasks, and are left untouched if the input fits in one task.
    """
    spark = df.sparkSession
    max_task_bytes = _parse_byte_size(spark, spark.conf.get(TASK_BYTES_KEY, "16m"))
    input_bytes = _estimate_input_bytes(df)
    if input_bytes <= max_task_bytes:
        return df
    with _conf_lock:
        for key, limit in (
            (_MAX_PARTITION_BYTES_KEY, max_task_bytes),
            (_ADVISORY_PARTITION_SIZE_KEY, 2 * max_task_bytes),
            (_MIN_PARTITION_SIZE_KEY, max_task_bytes),
        ):
            if _parse_byte_size(spark, spark.conf.get(key)) > limit:
                spark.conf.set(key, str(limit))
        target_partitions = max(
            2 * input_bytes // max_task_bytes, get_shuffle_partitions(spark)
        )
        if target_partitions > int(
            spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
            or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        ):
            spark.conf.set(_INITIAL_PARTITIONS_KEY, str(target_partitions))
    return df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        int(spark.conf.get(_INITIAL_PARTITIONS_KEY, "1")),
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Sum the known sizes of the inputs of ``df`` from plan statistics, without running a job."""
    unknown_size = _parse_byte_size(
        df.sparkSession, df.sparkSession.conf.get("spark.sql.defaultSizeInBytes")
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size != unknown_size)


def _parse_byte_size(spark: SparkSession, size: str) -> int:
    if size.isdigit():
        return int(size)
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)
