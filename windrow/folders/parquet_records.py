"""Read raw Parquet files whose schemas were inferred per file.

A column that was empty in a response is untyped in that file, and whole numbers may be integers in
one file and doubles in another. Spark's Parquet reader rejects such conflicting schemas, so each
file, which holds a single response, is cast to the declared types separately.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windrow.sources.responses import cast_response

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNREADABLE_FILE = "unreadable_file"


def decode_files(
    files: DataFrame,
    types: Mapping[str, str],
    headings: Sequence[str],
    key: Sequence[str],
) -> DataFrame:
    """Decode Parquet files into the ``lines`` DataFrame of :class:`ParsedRecords`.

    ``headings`` are the names that the source files use for the columns in ``types``.
    """
    metadata_df = files.drop("content")
    record_ddl = ", ".join(f"`{name}` {sql_type}" for name, sql_type in types.items())
    decoded_ddl = f"key_columns int, records array<struct<{record_ddl}>>, fault string"
    schema = StructType([*metadata_df.schema, *StructType.fromDDL(decoded_ddl)])
    arrow_schema = to_arrow_schema(schema)
    row_type = arrow_schema.field("records").type.value_type
    source_row_type = pa.struct(
        [field.with_name(name) for field, name in zip(row_type, headings)]
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_row in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            try:
                table = _open(file_row["content"][0]).read()
                (rows, _), names, error = (
                    cast_response(table, source_row_type),
                    table.column_names,
                    None,
                )
            except (pa.ArrowException, OSError):
                (rows, _), names = cast_response(None, source_row_type), []
                error = (
                    UNREADABLE_FILE if file_row["content"][0].as_buffer().size else None
                )
            records = pa.ListArray.from_arrays([0, len(rows)], rows.view(row_type))
            key_column_count = len(set(key).intersection(names)) if names else None
            columns = [
                *file_row.drop_columns("content").columns,
                [key_column_count],
                records,
                [error],
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    decoded_df = files.mapInArrow(decode_batches, schema)
    exploded_df = decoded_df.select(
        "*", posexplode_outer("records").alias("index", "record")
    )
    record_no = (col("index").cast("bigint") + 1).alias("record_no")
    return exploded_df.select(
        *metadata_df.columns, "key_columns", record_no, "record.*", "fault"
    )


def column_names(files: DataFrame) -> DataFrame:
    """Return the column names of all readable files in a single ``name`` column."""

    def list_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names: set[str] = set()
            for content in batch["content"]:
                with suppress(pa.ArrowException, OSError):
                    names.update(_open(content).schema_arrow.names)
            yield pa.record_batch({"name": pa.array(sorted(names), pa.string())})

    return files.select("content").mapInArrow(list_columns, "name string")


def _open(content: pa.BinaryScalar) -> pq.ParquetFile:
    return pq.ParquetFile(pa.BufferReader(content.as_buffer()))
