"""List the files in output folders and parse metadata from their paths.

A folder contains ``raw/DATASET/DATASET_START_END.csv`` per window, ``raw/DATASET/DATASET_DATE.csv``
per snapshot, ``state/DATASET.json``, and possibly unrelated files. All jobs in this package take
the files of any number of folders as one table with the columns ``file_id``, ``folder_id``,
``path`` (relative to the folder), ``modified_at`` and ``content``.
"""

from __future__ import annotations

import functools
import operator
import re
from collections.abc import Iterable
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    col,
    convert_timezone,
    count,
    length,
    lit,
    octet_length,
    regexp_extract,
    size,
    sort_array,
    split,
    substring,
    substring_index,
    when,
    xxhash64,
)

from windrow.datasets import EVENT_PRESETS, PRESETS, Dataset
from windrow.functions.csv_text import first_line
from windrow.functions.dates import parse_yyyymmdd
from windrow.functions.values import case_when
from windrow.operators.skew import scan_groups


def read_folders(
    spark: SparkSession, pattern: str, file_format: str = "csv"
) -> DataFrame:
    """Read the raw and state files of all folders matching a path or glob pattern.

    ``content`` is a string for CSV folders and binary for Parquet folders. ``folder_id`` is a hash
    of ``folder``, the folder's location. ``modified_at`` is null for zero-byte files.
    """
    file_glob = f"{pattern}/{{raw/*/*.{file_format},state/*.json}}"
    files = spark.read.format("binaryFile").load(file_glob)
    # Spark lists zero-byte files but returns no rows for them. Listed paths are URL-encoded.
    listed_paths = [unquote(uri).replace(":///", ":/", 1) for uri in files.inputFiles()]
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(listed_paths, pa.string())})
    )
    empty_files = paths_df.join(files, "path", "left_anti").withColumn(
        "content", lit(b"")
    )
    files = files.unionByName(empty_files, allowMissingColumns=True)
    path_regex = r"\A(.*)/(raw/[^/]+/[^/]+|state/[^/]+)\z"
    folder = regexp_extract("path", path_regex, 1)
    return files.select(
        xxhash64("path").alias("file_id"),
        xxhash64(folder).alias("folder_id"),
        folder.alias("folder"),
        regexp_extract("path", path_regex, 2).alias("path"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("modified_at"),
        col("content")
        .cast("string" if file_format == "csv" else "binary")
        .alias("content"),
    )


def detect_file_format(files: DataFrame) -> str:
    """Return the raw file format: Parquet if ``content`` is binary, otherwise CSV."""
    return "parquet" if dict(files.dtypes)["content"] == "binary" else "csv"


def select_raw_files(files: DataFrame, datasets: Iterable[Dataset]) -> DataFrame:
    """Select the files that match the raw zone naming pattern of the given datasets.

    Adds ``dataset``; ``stem``, the file name without the dataset prefix and extension; ``kind``,
    which is ``window``, ``snapshot`` or ``undated``; and ``first_date`` and ``last_date``, parsed
    from the stem.
    """
    names = [dataset.name for dataset in datasets]
    path_regex = rf"\Araw/({'|'.join(map(re.escape, names))})/\1_([^/]*)\.{detect_file_format(files)}\z"
    path, stem = col("path"), col("stem")
    # The regex alone is sufficient, but only the prefix filters can be pushed down to the scan.
    has_raw_prefix = functools.reduce(
        operator.or_, (path.startswith(f"raw/{name}/") for name in names)
    )

    first_date = parse_yyyymmdd(substring_index(stem, "_", 1))
    last_date = parse_yyyymmdd(substring_index(stem, "_", -1))
    is_dated = first_date.isNotNull() & last_date.isNotNull() & length(stem).isin(8, 17)
    kind = (
        when(~is_dated, "undated")
        .when(length(stem) == 8, "snapshot")
        .otherwise("window")
    )
    return (
        files.filter(has_raw_prefix & path.rlike(path_regex))
        .withColumn("dataset", regexp_extract(path, path_regex, 1))
        .withColumn("stem", regexp_extract(path, path_regex, 2))
        .withColumns(
            {
                "kind": kind,
                "first_date": when(is_dated, first_date),
                "last_date": when(is_dated, last_date),
            }
        )
    )


def select_window_files(
    files: DataFrame, datasets: Iterable[Dataset] = EVENT_PRESETS
) -> DataFrame:
    """Select raw files named with two valid dates, parsed as ``window_start`` and ``window_end``."""
    window_files = select_raw_files(files, datasets).filter(col("kind") == "window")
    return window_files.withColumnsRenamed(
        {"first_date": "window_start", "last_date": "window_end"}
    )


def select_snapshot_files(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Select the dataset's raw files named with a single valid date, parsed as ``run_date``."""
    snapshot_files = select_raw_files(files, [dataset]).filter(
        col("kind") == "snapshot"
    )
    return snapshot_files.withColumnRenamed("first_date", "run_date")


def build_inventory(files: DataFrame) -> DataFrame:
    """Return one row per raw file, with its size and ``read_order`` per folder and dataset."""
    raw_files = select_raw_files(files, PRESETS.values())
    raw_files = raw_files.withColumn(
        "size_bytes", octet_length("content").cast("bigint")
    )
    metadata_columns = [
        "folder_id",
        "path",
        "dataset",
        "kind",
        "first_date",
        "last_date",
    ]
    # Paths in a raw zone share a prefix ending in the dataset name, followed by the start date.
    start_date = substring("path", length("dataset") * 2 + len("raw//_") + 1, 8)
    numbered_df = scan_groups(
        raw_files.select(*metadata_columns, "size_bytes"),
        ["folder_id", "dataset"],
        "path",
        slice_by=start_date,
    )
    return numbered_df.select(
        *metadata_columns, col("running").alias("read_order"), "size_bytes"
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Count files per folder, event dataset and header, and compare with the default fields."""
    headers = (
        select_raw_files(files, EVENT_PRESETS)
        .groupBy("folder_id", "dataset", first_line(col("content")).alias("header"))
        .agg(count("*").alias("file_count"))
    )
    actual_fields = array_remove(split("header", ","), "")
    expected_fields = case_when(
        "dataset", {d.name: lit(list(d.fields)) for d in EVENT_PRESETS}
    )
    key_columns = case_when(
        "dataset", {d.name: lit(list(d.key)) for d in EVENT_PRESETS}
    )
    return headers.withColumns(
        {
            "missing_fields": array_join(
                sort_array(array_except(expected_fields, actual_fields)), ","
            ),
            "extra_fields": array_join(
                sort_array(array_except(actual_fields, expected_fields)), ","
            ),
            "key_incomplete": (col("header") != "")
            & (size(array_except(key_columns, actual_fields)) > 0),
        }
    )
