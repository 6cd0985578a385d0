"""Built-in jobs that read the ``folder_files`` table of a data directory.

Jobs with output write to ``output_dir``, which defaults to a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from windrow.datasets import HISTORY_RANGE, OFFICERS, SECURITIES, UNLOCKS
from windrow.folders import checks, conversion, listing, merging, state_files
from windrow.folders.records import RECORD_ORDER, read_records
from windrow.folders.resuming import FolderStores
from windrow.functions.windows import WINDOW_BOUNDS, DateRange
from windrow.session import new_scratch_path
from windrow.sources.tables import read_table
from windrow.storage.table import Table


def raw_zone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each folder's raw files in read order, with the dates parsed from their names."""
    return listing.build_inventory(_files(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each folder's headers, flagging incomplete keys that would merge distinct events."""
    return listing.detect_header_drift(_files(spark, data_dir))


def state_file_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each folder's state files, and flag those that are corrupt or ahead of the data."""
    return state_files.validate_state_files(_files(spark, data_dir))


def folder_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each folder's date ranges with no file, and flag those that resumed runs would skip."""
    return checks.find_missing_days(_files(spark, data_dir))


def folder_stale_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List share unlocks where consolidation keeps an older file's values over a correction."""
    return checks.find_stale_records(_files(spark, data_dir), UNLOCKS)


def raw_csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all raw officer files into one typed table. Malformed records go to ``quarantine``."""
    raw_files = listing.select_raw_files(_files(spark, data_dir), [OFFICERS])
    parsed = read_records(
        raw_files.select("file_id", "folder_id", "path", "content"), OFFICERS
    )
    parsed = parsed.parsed_once()
    Table(spark, f"{_resolve_output_dir(spark, output_dir)}/quarantine").write(
        parsed.malformed
    )
    return parsed.sound.drop("folder_id", "path")


def folder_consolidate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each folder's curated share-unlock table from its raw CSV files."""
    files = _files(spark, data_dir)
    curated_df = merging.consolidate_folders(
        files, UNLOCKS, _resolve_output_dir(spark, output_dir)
    )
    return curated_df.select("folder_id", *RECORD_ORDER, *UNLOCKS.fields)


def folder_resume_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_range: DateRange = HISTORY_RANGE,
) -> DataFrame:
    """Import each folder, load share unlocks after its watermark, and consolidate old and new rows.

    A later run with the same ``output_dir`` resumes from the watermarks saved by this run.
    """
    stores = FolderStores(spark, _resolve_output_dir(spark, output_dir), UNLOCKS)
    if not stores.marks.recover().exists():
        stores.adopt(_files(spark, data_dir))
    stores.resume(read_table(spark, data_dir, "folder_feed"), date_range)
    return stores.consolidate().select("folder_id", "path", "origin", *UNLOCKS.fields)


def folder_snapshot_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each folder's current securities list from its latest dated snapshot file."""
    files = _files(spark, data_dir)
    return merging.consolidate_latest_snapshots(
        files, SECURITIES, _resolve_output_dir(spark, output_dir)
    )


def raw_zone_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact each folder's share-unlock files by month, and report the row and file savings."""
    return merging.compact_folders(
        _files(spark, data_dir), UNLOCKS, _resolve_output_dir(spark, output_dir)
    )


def folder_to_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each folder's CSV windows to Parquet, and report control totals per window."""
    entries = conversion.convert_folders(
        _files(spark, data_dir), _resolve_output_dir(spark, output_dir)
    )
    total_columns = ["rows_written", "rows_rejected", "share_total"]
    return entries.select(
        col("store_id").alias("folder_id"), "dataset", *WINDOW_BOUNDS, *total_columns
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "folder_files")


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "folders")
