"""Streaming upserts into curated tables.

Deduplication picks the latest row per key by the ordering columns rather than by arrival time, so
results don't depend on the order or size of micro-batches.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from windrow.curation.merge import monthly_table, with_event_month
from windrow.datasets import EventDataset, SnapshotDataset
from windrow.folders.listing import select_raw_files
from windrow.folders.merging import flag_keyed_folders, dedup_folder_records
from windrow.folders.records import RECORD_ORDER, ParsedRecords, read_records
from windrow.operators.dedup import keep_last, keep_last_with_aggregates
from windrow.plans.volumes import filter_dated_events
from windrow.storage.table import Table
from windrow.storage.upsert import COMPACT_EVERY, Merge
from windrow.streaming.runner import RunningStream, Sink, start


def consolidate_events(
    events: DataFrame,
    dataset: EventDataset,
    output_dir: str,
    interval: str | None = None,
) -> RunningStream:
    """Append events with valid dates to ``raw`` and upsert the latest per key into ``curated``."""
    spark = events.sparkSession
    sinks = [
        Sink(Table(spark, f"{output_dir}/raw")),
        Sink(
            monthly_table(spark, f"{output_dir}/curated"),
            prepare=lambda batch_df: with_event_month(batch_df, dataset),
            merge=Merge(
                dataset.key, lambda df: keep_last(df, dataset.key, dataset.order)
            ),
        ),
    ]
    valid_events = filter_dated_events(events, dataset).select(*dataset.stored_columns)
    return start(valid_events, sinks, output_dir, interval)


def ingest_raw_files(
    files: DataFrame,
    dataset: EventDataset,
    output_dir: str,
    interval: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> RunningStream:
    """Upsert the latest CSV record per folder and key into ``curated``; quarantine malformed ones.

    A folder is not deduplicated until one of its headers contains a key column. A later file may
    add one, so records from files without key columns are stored individually and merged on read.
    """
    spark = files.sparkSession
    raw_files = select_raw_files(files, [dataset]).select(
        "folder_id", "path", "content"
    )
    parsed = read_records(raw_files, dataset)
    merge_key = ["folder_id", *dataset.key, "own_place"]

    def to_records(batch_df: DataFrame) -> ParsedRecords:
        return replace(parsed, lines=batch_df)

    def prepare_valid_records(batch_df: DataFrame) -> DataFrame:
        fallback_key = when(col("key_columns") == 0, struct(*RECORD_ORDER))
        return to_records(batch_df.withColumn("own_place", fallback_key)).sound

    quarantine_sink = Sink(
        Table(spark, f"{output_dir}/quarantine"), lambda df: to_records(df).malformed
    )
    folders_sink = Sink(
        Table(spark, f"{output_dir}/folders"),
        lambda batch_df: flag_keyed_folders(to_records(batch_df)),
        Merge(["folder_id"], lambda df: keep_last(df, ["folder_id"], ["keyed"])),
        compact_every,
    )
    curated_sink = Sink(
        Table(spark, f"{output_dir}/curated"),
        prepare_valid_records,
        Merge(merge_key, lambda df: keep_last(df, merge_key, RECORD_ORDER)),
        compact_every,
    )

    def read_curated() -> DataFrame:
        df = curated_sink.read().drop("own_place")
        is_null_key = coalesce(
            *[col(name).cast("string") for name in dataset.key]
        ).isNull()
        null_key_df = dedup_folder_records(
            df.filter(is_null_key), folders_sink.read(), dataset
        )
        return df.filter(~is_null_key).unionByName(null_key_df)

    stream = start(
        parsed.lines,
        [quarantine_sink, folders_sink, curated_sink],
        output_dir,
        interval,
    )
    return RunningStream(stream.query, read_curated)


def track_dimension(
    snapshots: DataFrame,
    dataset: SnapshotDataset,
    output_dir: str,
    interval: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> RunningStream:
    """Upsert the latest row for each non-null key, tracking ``first_seen`` and ``last_seen``."""
    updates = snapshots.dropna(subset=list(dataset.key)).select(
        *dataset.stored_columns,
        col(dataset.pull_column).alias("first_seen"),
        col(dataset.pull_column).alias("last_seen"),
    )

    def merge_updates(df: DataFrame) -> DataFrame:
        order_by = ["last_seen", *dataset.order]
        return keep_last_with_aggregates(
            df, dataset.key, order_by, first_seen=F.min("first_seen")
        )

    table = Table(snapshots.sparkSession, f"{output_dir}/curated")
    sink = Sink(
        table, merge=Merge(dataset.key, merge_updates), compact_every=compact_every
    )
    return start(updates, [sink], output_dir, interval)


def with_latest_pull_flag(dimension_df: DataFrame) -> DataFrame:
    """Add ``in_latest_pull``, which isn't stored because one new row can change it for all keys."""
    latest_pull_time = dimension_df.agg(F.max("last_seen")).scalar()
    return dimension_df.withColumn(
        "in_latest_pull", col("last_seen") == latest_pull_time
    )
