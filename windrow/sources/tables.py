"""Read the Parquet tables (``NAME.parquet``) in a data directory with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from windrow.datasets import (
    COMPANIES,
    EVENT_PRESETS,
    OFFICERS,
    SECURITIES,
    UNLOCKS,
    Dataset,
)
from windrow.operators.union import union_by_name
from windrow.plans.manifest import CALL_LOG_SCHEMA, MANIFEST_SCHEMA

SCHEMAS = {
    SECURITIES.name: f"{SECURITIES.schema()}, pulled_at timestamp_ntz",
    COMPANIES.name: f"{COMPANIES.schema()}, pulled_at timestamp_ntz",
    OFFICERS.name: f"{OFFICERS.schema()}, published_at timestamp_ntz",
    UNLOCKS.name: f"{UNLOCKS.schema()}, published_at timestamp_ntz",
    "folder_files": (
        "file_id bigint, folder_id bigint, path string, modified_at timestamp_ntz, content string"
    ),
    "folder_feed": f"{UNLOCKS.schema()}, folder_id bigint",
    "load_requests": (
        "request_id bigint, store_id bigint, dataset string, start_date string, end_date string, "
        "years int, grain string, resume boolean, force boolean, submitted_at timestamp_ntz"
    ),
    "load_manifest": MANIFEST_SCHEMA,
    "call_log": CALL_LOG_SCHEMA,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table stored as either a single file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Stream a table's existing and new files. A large backlog spans several micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file source needs a directory or a glob; the braces turn a single file path into a glob.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def union_dataset_reports(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, Dataset], DataFrame],
    datasets: Iterable[Dataset] = EVENT_PRESETS,
) -> DataFrame:
    """Run a report on each dataset's table and union the results, prepending a ``dataset`` column."""
    return union_by_name(
        report_fn(read_table(spark, data_dir, d.name), d).select(
            lit(d.name).alias("dataset"), "*"
        )
        for d in datasets
    )
