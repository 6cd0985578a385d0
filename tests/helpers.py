"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from windrow import DateRange
from windrow.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def jan(day: int) -> date:
    """Return the given day of January 2024."""
    return date(2024, 1, day)


def jan_range(start_day: int, end_day: int) -> DateRange:
    """Return a date range within January 2024."""
    return DateRange(jan(start_day), jan(end_day))


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuples or dicts. Dicts may omit columns."""
    columns = [column.replace("`", "").split() for column in schema.split(",")]
    arrow_schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns})
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(map(tuple, selected_df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_table_as_dicts(data_dir: str, name: str) -> list[dict]:
    """Read an entire table as a list of dicts, for brute-force checks."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def assert_tables_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and rounding error in float sums."""
    actual = actual_df.toArrow()
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert len(actual) == len(expected)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            for i, (left, right) in enumerate(pairs):
                assert _values_equal(left, right), [
                    t.slice(i, 1).to_pylist() for t in (actual, expected)
                ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
