"""Write and read tables that are globally sorted across their files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, regexp_extract

from windrow.storage.table import Table


def write_sorted(table: Table, df: DataFrame, sort_cols: Sequence[str]) -> None:
    """Overwrite an unpartitioned Parquet table with rows globally sorted by ``sort_cols``.

    The sort is range-partitioned, so each task writes one contiguous range and reading the files
    in name order yields the sorted rows.
    """
    table.write(df.orderBy(*sort_cols))


def read_with_positions(table: Table) -> DataFrame:
    """Read a table written by :func:`write_sorted`, adding a consecutive, 1-based ``position``.

    The position is the row's index within its file plus the row count of all earlier files. Only
    the per-file counts (one per shuffle partition) are sorted and broadcast, so the data rows are
    not shuffled again.
    """
    table_df = table.read()
    indexed_df = table_df.select("*", "_metadata.file_name", "_metadata.row_index")
    partition_id = regexp_extract("file_name", r"\Apart-([0-9]+)", 1).cast("int")
    file_offset = F.sum("count").over(Window.orderBy(partition_id, "file_name")) - col(
        "count"
    )
    offsets_df = (
        indexed_df.groupBy("file_name").count().withColumn("rows_before", file_offset)
    )
    position = (col("rows_before") + col("row_index") + 1).alias("position")
    joined_df = indexed_df.join(broadcast(offsets_df.drop("count")), "file_name")
    return joined_df.select(position, *table_df.columns)
