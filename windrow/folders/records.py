"""Parse raw files using each file's own header and declared types instead of schema inference."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_size,
    col,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from windrow.datasets import RESERVED_COLUMNS, Dataset
from windrow.folders.listing import detect_file_format
from windrow.folders.parquet_records import column_names, decode_files
from windrow.functions import csv_text
from windrow.functions.values import empty_as_null, prevent_inlining
from windrow.session import materialize

# Deduplication keeps the last record, ordered by path and then by position in the file.
RECORD_ORDER = ("path", "record_no")

# Metadata columns added during ingestion. Data fields cannot use these names.
_METADATA_COLUMNS = (
    "folder_id origin record_no record fault key_columns keyed own_place month_start"
)


@dataclass(frozen=True)
class ParsedRecords:
    """Records parsed from raw files.

    Attributes:
        lines: One row per record, with the file's metadata columns, a 1-based ``record_no``, the
            typed ``fields`` and any parse error in ``fault``. A file without records has one row
            with a null ``record_no``. ``key_columns`` is the number of key columns in the header,
            or null if there is no header.
    """

    lines: DataFrame
    fields: Sequence[str]

    @property
    def sound(self) -> DataFrame:
        """Valid records. Fields missing from the header or the record are null."""
        valid_df = self.lines.filter(isnotnull("record_no") & isnull("fault"))
        return valid_df.drop("key_columns", "fault", "record")

    @property
    def malformed(self) -> DataFrame:
        """CSV records with too many fields or an unclosed quote, and unreadable Parquet files."""
        return self.lines.filter(isnotnull("fault")).drop("key_columns", *self.fields)

    def parsed_once(self) -> ParsedRecords:
        """Materialize the records in the scratch directory so that reuse does not reparse them."""
        return replace(self, lines=materialize(self.lines, "records"))


def parse_header_names(content: Column) -> Column:
    """Return the column names in a file's first record, or null if it has no records."""
    header = empty_as_null(csv_text.first_record(content))
    return transform(csv_text.split_fields(header), csv_text.unquote)


def read_records(
    files: DataFrame, *datasets: Dataset, undeclared: bool = False
) -> ParsedRecords:
    """Parse the ``content`` of each file without a shuffle.

    If ``undeclared`` is set, scan all headers first and keep undeclared columns as strings.
    """
    types = {
        name: dataset.type_of(name)
        for dataset in datasets
        for name in (*dataset.columns, *dataset.fields)
        if name not in dataset.order
    }
    headings = {name: name for name in types}
    if undeclared:
        reserved = [
            *files.columns,
            *(name for dataset in datasets for name in dataset.order),
        ]
        headings |= _find_undeclared_columns(files, list(types), reserved)
    types = {name: types.get(name, "string") for name in headings}
    key = sorted({name for dataset in datasets for name in dataset.key})
    parse = decode_files if detect_file_format(files) == "parquet" else _parse_csv
    return ParsedRecords(parse(files, types, list(headings.values()), key), list(types))


def _find_undeclared_columns(
    files: DataFrame,
    declared: Sequence[str],
    reserved: Sequence[str],
    max_columns: int = 2000,
) -> dict[str, str]:
    """Map a sanitized, unique name for each undeclared column to its original header name."""
    if detect_file_format(files) == "parquet":
        names_df = column_names(files)
    else:
        names_df = files.select(
            explode(parse_header_names(col("content"))).alias("name")
        )
    rows = (
        names_df.filter(~col("name").isin(declared))
        .distinct()
        .limit(max_columns + 1)
        .collect()
    )
    if len(rows) > max_columns:
        raise ValueError(
            f"the files have over {max_columns} different columns; do some lack a header?"
        )
    used_names = {
        name.lower()
        for name in (
            *declared,
            *reserved,
            *RESERVED_COLUMNS,
            *_METADATA_COLUMNS.split(),
        )
    }
    columns = {}
    for heading in sorted(name for (name,) in rows):
        name = "_".join(re.findall(r"[^\W_]+", heading)) or "column"
        if name != heading or name.lower() in used_names:
            name = f"{name}_{zlib.crc32(heading.encode()):08x}"
        used_names.add(name.lower())
        columns[name] = heading
    return columns


def _parse_csv(
    files: DataFrame,
    types: Mapping[str, str],
    headings: Sequence[str],
    key: Sequence[str],
) -> DataFrame:
    file_cols = files.drop("content").columns
    header_cols = {
        "places": array(
            *[(array_position("header", h) - 1).cast("int") for h in headings]
        ),
        "header_size": array_size("header"),
        "key_columns": array_size(array_intersect("header", lit(list(key)))),
    }
    body = F.slice("records", 2, greatest(size("records") - 1, lit(0)))
    records_df = (
        files.withColumn("records", csv_text.split_records(col("content")))
        .withColumn("header", parse_header_names(col("content")))
        .withColumns(header_cols)
        .select(
            *file_cols, *header_cols, posexplode_outer(body).alias("index", "record")
        )
        .withColumn("fields", prevent_inlining(csv_text.split_fields(col("record"))))
    )
    parse_error = when(
        csv_text.has_unclosed_quote(col("fields")), "unclosed_quote"
    ).when(array_size("fields") > col("header_size"), "too_many_fields")
    string_cols = [
        csv_text.unquote(get("fields", col("places")[index])).alias(name)
        for index, name in enumerate(types)
    ]
    record_no = (col("index").cast("bigint") + 1).alias("record_no")
    typed_cols = {
        name: csv_text.cast_to_declared_type(col(name), name, types[name])
        for name in types
    }
    record_cols = [
        "key_columns",
        record_no,
        *string_cols,
        parse_error.alias("fault"),
        "record",
    ]
    parsed_df = records_df.select(*file_cols, *record_cols)
    return parsed_df.withColumns(
        typed_cols | {"record": when(isnotnull("fault"), col("record"))}
    )
