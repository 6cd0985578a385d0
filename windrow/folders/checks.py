"""Pre-migration data quality checks for output folders: coverage gaps and stale records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, array_size, coalesce, col, date_add, lit

from windrow.audits.coverage import find_gaps
from windrow.datasets import EventDataset
from windrow.folders.listing import select_raw_files, select_window_files
from windrow.folders.records import RECORD_ORDER, parse_header_names, read_records
from windrow.folders.state_files import validate_state_files
from windrow.functions.dates import day_count
from windrow.functions.values import concat_matching_labels
from windrow.functions.windows import WINDOW_BOUNDS
from windrow.operators.dedup import last_values
from windrow.plans.manifest import LOADED

_ZONE_KEY = ["folder_id", "dataset"]


def find_missing_days(files: DataFrame) -> DataFrame:
    """Find date ranges with no file, between windows or between the last window and the watermark.

    ``behind_mark`` flags gaps that start on or before the watermark. The folder's loader treats
    them as already loaded, so a resumed run will not fetch them.
    """
    states = validate_state_files(files)
    entries = select_window_files(files).select(
        col("folder_id").alias("store_id"),
        "dataset",
        *WINDOW_BOUNDS,
        lit(LOADED).alias("status"),
    )
    interior_gaps = find_gaps(entries).withColumnRenamed("store_id", "folder_id")
    trailing_gaps = states.filter(
        col("last_file_end") < col("last_end_date")
    ).withColumns(
        {"gap_start": date_add("last_file_end", 1), "gap_end": col("last_end_date")}
    )
    gaps = interior_gaps.join(states, _ZONE_KEY, "left").unionByName(
        trailing_gaps, allowMissingColumns=True
    )
    is_behind_watermark = coalesce(col("gap_start") <= col("last_end_date"), lit(False))
    return gaps.select(
        *_ZONE_KEY,
        "gap_start",
        "gap_end",
        day_count("gap_start", "gap_end").alias("gap_days"),
        is_behind_watermark.alias("behind_mark"),
    )


def find_stale_records(files: DataFrame, dataset: EventDataset) -> DataFrame:
    """Find keys whose consolidated values differ from those in the most recently modified file.

    Consolidation orders by file name, so an older file with a later window start overrides a newer
    correction. Only CSV files with all default fields are compared, so that a missing column is
    not mistaken for a correction.
    """
    missing_fields = array_except(
        lit(list(dataset.fields)), parse_header_names(col("content"))
    )
    complete_files = select_raw_files(files, [dataset]).filter(
        array_size(missing_fields) == 0
    )
    complete_files = complete_files.select(
        "folder_id", "path", "modified_at", "content"
    )
    valid_df = read_records(complete_files, dataset).sound

    value_columns = [name for name in dataset.fields if name not in dataset.key]
    versions_df = valid_df.groupBy("folder_id", *dataset.key).agg(
        last_values(valid_df, ["path", *value_columns], RECORD_ORDER).alias("kept"),
        last_values(
            valid_df, ["path", *value_columns], ["modified_at", *RECORD_ORDER]
        ).alias("newest"),
    )
    consolidated = col("kept")
    latest = col("newest")
    differing_fields = concat_matching_labels(
        {name: ~consolidated[name].eqNullSafe(latest[name]) for name in value_columns}
    )
    return versions_df.filter(differing_fields.isNotNull()).select(
        "folder_id",
        *dataset.key,
        consolidated["path"].alias("kept_path"),
        latest["path"].alias("newest_path"),
        differing_fields.alias("differing_fields"),
    )
