"""Summary metrics for load runs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class RunSummary:
    """Metrics for one run of one dataset.

    Attributes:
        window_count: Windows stored or skipped. For a dimension, the number of shards requested.
        row_count: Raw rows stored after deduplication.
        file_count: Logical outputs written, including empty ones.
        fetch_count: Source requests completed, including those that triggered a split.
        run_seq: The run's sequence number in the manifest, if it has entries there.
        last_end_date: The watermark after the run.
        curated_rows: The row count of the curated table, if the run published one.
    """

    dataset: str
    window_count: int = 0
    row_count: int = 0
    file_count: int = 0
    fetch_count: int = 0
    run_seq: int | None = None
    last_end_date: date | None = None
    curated_rows: int | None = None


_SUMMARY_SCHEMA = pa.schema(
    {
        "dataset": pa.string(),
        "window_count": pa.int64(),
        "row_count": pa.int64(),
        "file_count": pa.int64(),
        "fetch_count": pa.int64(),
        "run_seq": pa.int64(),
        "last_end_date": pa.date32(),
        "curated_rows": pa.int64(),
    }
)


def summaries_to_df(spark: SparkSession, summaries: Iterable[RunSummary]) -> DataFrame:
    """Convert run summaries to a DataFrame with one row per summary."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(map(asdict, summaries)), _SUMMARY_SCHEMA)
    )
