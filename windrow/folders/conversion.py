"""Convert the window files of existing folders to Parquet, to avoid fetching them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from windrow.datasets import EVENT_PRESETS, EventDataset
from windrow.folders.listing import select_window_files
from windrow.folders.parquet_records import UNREADABLE_FILE
from windrow.folders.records import read_records
from windrow.functions.windows import WINDOW_BOUNDS, is_ordered_window
from windrow.loads.commit import bootstrap_store
from windrow.operators.union import union_by_name
from windrow.plans.manifest import FAILED, LOADED, to_manifest_entries, has_status
from windrow.sizing import tune_partition_sizes
from windrow.storage.store import Store
from windrow.storage.table import Table, replace_tables

_ZONE_KEY = ["folder_id", "dataset"]
_WINDOW_KEY = [*_ZONE_KEY, *WINDOW_BOUNDS]


def convert_folders(
    files: DataFrame, output_dir: str, file_per_window: bool = False
) -> DataFrame:
    """Convert the raw windows of all folders to typed Parquet, and return the new manifest.

    Valid records are written to ``raw`` with their ``record_no``, and malformed records to
    ``quarantine``. The ``manifest`` is written last, after reading the Parquet output back. It has
    a loaded entry per readable file, including empty files, and uses the folder as ``store_id``, so
    the planning jobs and the request queue can consume it directly. ``share_total`` is a control
    total of ``float_share``.

    Most folders and windows are small, so by default the raw zone is partitioned by dataset only
    and sorted by folder and window, relying on Parquet statistics for data skipping. The file count
    then scales with data volume rather than folder count. Set ``file_per_window`` to partition by
    folder, dataset and window instead.
    """
    spark = files.sparkSession
    window_files = select_window_files(files).select(*_WINDOW_KEY, "content")
    parsed = read_records(window_files, *EVENT_PRESETS, undeclared=True).parsed_once()
    quarantine = Table(spark, f"{output_dir}/quarantine")
    raw_path = f"{output_dir}/raw"
    valid_df = tune_partition_sizes(parsed.sound)
    if file_per_window:
        raw_table = Table(
            spark, raw_path, partition_by=_WINDOW_KEY, sort_by=["record_no"]
        )
    else:
        sort_columns = ["folder_id", *WINDOW_BOUNDS, "record_no"]
        raw_table = Table(
            spark,
            raw_path,
            partition_by=["dataset"],
            sort_by=sort_columns,
            rebalance=False,
        )
        valid_df = valid_df.repartitionByRange(*sort_columns)
    replace_tables((quarantine, parsed.malformed), (raw_table, valid_df))

    audit_df = union_by_name(
        [
            parsed.lines.select(*_WINDOW_KEY, "fault"),
            raw_table.read().select(*_WINDOW_KEY, "record_no", "float_share"),
        ]
    )
    totals = audit_df.groupBy(*_WINDOW_KEY).agg(
        F.count("record_no").alias("rows_written"),
        F.count("fault").alias("rows_rejected"),
        F.sum("float_share").alias("share_total"),
        bool_or(col("fault") == UNREADABLE_FILE).alias("unreadable"),
    )
    run_columns = {
        "store_id": col("folder_id"),
        "run_seq": lit(1).cast("bigint"),
        "status": when(col("unreadable"), FAILED).otherwise(LOADED),
        "rows_fetched": col("rows_written") + col("rows_rejected"),
    }
    entries = to_manifest_entries(
        totals.withColumns(run_columns), "rows_rejected", "share_total"
    )
    return Table(spark, f"{output_dir}/manifest").write(entries).read()


def import_converted_folder(
    output_dir: str, store: Store, dataset: EventDataset
) -> Store:
    """Bootstrap a new store with a dataset from the converted folder matching its ``store_id``.

    The watermark is set to the end of the last loaded window, so the store can be resumed and
    consolidated like any other.
    """

    def read_store_rows(table_name: str, id_column: str) -> DataFrame:
        predicate = (col(id_column) == store.store_id) & (
            col("dataset") == dataset.name
        )
        return (
            Table(store.spark, f"{output_dir}/{table_name}")
            .read()
            .filter(predicate & is_ordered_window())
        )

    raw_df, entries = read_store_rows("raw", "folder_id").drop(
        *_ZONE_KEY
    ), read_store_rows("manifest", "store_id")
    non_null_counts = (
        raw_df.select([F.count(name).alias(name) for name in raw_df.columns])
        .first()
        .asDict()
    )
    required_columns = (*WINDOW_BOUNDS, "record_no", *dataset.fields)
    raw_df = raw_df.select(
        [
            name
            for name, count in non_null_counts.items()
            if count or name in required_columns
        ]
    )
    raw_df = raw_df.withColumn("run_seq", lit(1).cast("bigint"))
    watermark = entries.filter(has_status(LOADED)).agg(F.max("window_end")).first()[0]
    numbered_df = raw_df.withColumnRenamed("record_no", dataset.order[0])
    return bootstrap_store(store, dataset, numbered_df, entries, watermark)
