"""Consolidate and compact the raw files of many folders at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from windrow.datasets import Dataset, EventDataset, SnapshotDataset
from windrow.folders.listing import select_raw_files, select_snapshot_files
from windrow.folders.records import RECORD_ORDER, ParsedRecords, read_records
from windrow.functions.dates import parse_yyyymmdd
from windrow.operators.dedup import keep_last
from windrow.session import materialize
from windrow.storage.table import Table, replace_tables


def consolidate_folders(
    files: DataFrame, dataset: EventDataset, output_dir: str
) -> DataFrame:
    """Write the latest record per folder and key to ``curated``, and return the written table.

    The table has one partition per non-empty folder. Malformed records go to ``quarantine``.
    Undeclared columns are kept as strings.
    """
    parsed = _parse_raw_files(files, dataset)
    deduped_df = dedup_folder_records(parsed.sound, flag_keyed_folders(parsed), dataset)
    return _write_with_quarantine(
        _get_curated_table(files, output_dir), deduped_df, parsed, output_dir
    )


def compact_folders(
    files: DataFrame,
    dataset: EventDataset,
    output_dir: str,
    file_per_folder: bool = False,
) -> DataFrame:
    """Write the deduplicated records to ``compacted``, organized by folder and month.

    Records retain their source path and position, so consolidating them, alone or with newer files,
    gives the same result as before compaction. Returns record and file counts per folder and month,
    before and after compaction.

    The output is partitioned by month, with a separate partition for undated records. A folder
    often has only a few rows per month, so by default folders share files and are sorted within
    them, relying on Parquet statistics for data skipping. Set ``file_per_folder`` to partition by
    folder and month instead.
    """
    parsed = _parse_raw_files(files, dataset)
    month_key = ["folder_id", "month_start"]
    month_start = trunc(parse_yyyymmdd(dataset.date_column), "month")
    valid_df = parsed.sound.withColumn("month_start", month_start)
    compacted_table = Table(
        files.sparkSession,
        f"{output_dir}/compacted",
        partition_by=month_key if file_per_folder else ["month_start"],
        sort_by=RECORD_ORDER if file_per_folder else ["folder_id", *RECORD_ORDER],
    )
    deduped_df = dedup_folder_records(valid_df, flag_keyed_folders(parsed), dataset)
    compacted_df = _write_with_quarantine(
        compacted_table, deduped_df, parsed, output_dir
    )

    before_after_df = valid_df.select(
        *month_key, "path", lit(False).alias("after")
    ).unionByName(compacted_df.select(*month_key, "path", lit(True).alias("after")))
    counts_per_file = before_after_df.groupBy(*month_key, "path").agg(
        count_if(~col("after")).alias("before"), count_if("after").alias("after")
    )
    return counts_per_file.groupBy(*month_key).agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        count("*").alias("files_before"),
        count_if(col("after") > 0).alias("files_needed"),
    )


def consolidate_latest_snapshots(
    files: DataFrame, dataset: SnapshotDataset, output_dir: str
) -> DataFrame:
    """Deduplicate each folder's latest snapshot by key, write it to ``curated``, and return it.

    Older snapshots are not parsed. A folder whose latest snapshot is empty produces no rows.
    """
    snapshot_files = select_snapshot_files(files, dataset).select(
        "folder_id", "run_date", "path", "content"
    )
    latest_dates = snapshot_files.groupBy("folder_id").agg(
        F.max("run_date").alias("run_date")
    )
    parsed = read_records(
        snapshot_files.join(latest_dates, latest_dates.columns, "left_semi"), dataset
    ).parsed_once()
    current_df = keep_last(parsed.sound, ["folder_id", *dataset.key], RECORD_ORDER)
    return _write_with_quarantine(
        _get_curated_table(files, output_dir),
        current_df.drop(*RECORD_ORDER),
        parsed,
        output_dir,
    )


def flag_keyed_folders(parsed: ParsedRecords) -> DataFrame:
    """Return one row per folder, with ``keyed`` true if any of its headers has a key column."""
    is_keyed = zeroifnull(F.max("key_columns")) > 0
    return parsed.lines.groupBy("folder_id").agg(is_keyed.alias("keyed"))


def dedup_folder_records(
    records: DataFrame, folders: DataFrame, dataset: EventDataset
) -> DataFrame:
    """Keep the latest record per folder and key. Folders that aren't ``keyed`` keep all records."""
    # Keyless folders are rare. Materializing them gives Spark the size of the list, so it can use
    # a broadcast join instead of shuffling the records.
    keyless_folders = materialize(
        folders.filter(~col("keyed")).select("folder_id", "keyed"), "keyless"
    )
    surrogate_key = when(~col("keyed"), struct(*RECORD_ORDER))
    joined_df = records.join(keyless_folders, "folder_id", "left").withColumn(
        "own_place", surrogate_key
    )
    deduped_df = keep_last(
        joined_df, ["folder_id", *dataset.key, "own_place"], RECORD_ORDER
    )
    return deduped_df.select(*records.columns)


def _parse_raw_files(files: DataFrame, dataset: Dataset) -> ParsedRecords:
    raw_files = select_raw_files(files, [dataset]).select(
        "folder_id", "path", "content"
    )
    return read_records(raw_files, dataset, undeclared=True).parsed_once()


def _write_with_quarantine(
    table: Table, df: DataFrame, parsed: ParsedRecords, output_dir: str
) -> DataFrame:
    """Write ``df`` to ``table`` and malformed records to quarantine, then read ``table`` back."""
    quarantine = Table(table.spark, f"{output_dir}/quarantine")
    replace_tables((quarantine, parsed.malformed), (table, df))
    return table.read()


def _get_curated_table(files: DataFrame, output_dir: str) -> Table:
    path = f"{output_dir}/curated"
    return Table(files.sparkSession, path, partition_by=["folder_id"])
