"""Cast API responses to the declared schema, nulling invalid values instead of failing."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Response = pd.DataFrame | pa.Table | None

MAX_PAGE_ROWS = 1 << 16


def iter_pages(response: Response | Iterator[Response]) -> Iterator[Response]:
    """Split a single or paginated response into pages of at most :data:`MAX_PAGE_ROWS` rows."""
    for page in response if isinstance(response, Iterator) else [response]:
        for offset in range(0, 0 if page is None else len(page), MAX_PAGE_ROWS):
            indexer = page.iloc if isinstance(page, pd.DataFrame) else page
            yield indexer[offset : offset + MAX_PAGE_ROWS]


def cast_response(
    response: Response, row_type: pa.StructType
) -> tuple[pa.Array, pa.Array]:
    """Cast a response to ``row_type``, returning struct arrays of typed rows and rejected strings.

    Missing columns, pandas NaN and values that fail to cast become null.
    """
    num_rows = 0 if response is None else len(response)
    columns = [
        _cast_column(_extract_column(response, field.name, num_rows), field.type)
        for field in row_type
    ]
    values, rejected = zip(*columns)
    names = [field.name for field in row_type]
    rows = pa.StructArray.from_arrays(values, fields=list(row_type))
    return rows, pa.StructArray.from_arrays(rejected, names)


def _extract_column(response: Response, name: str, num_rows: int) -> pa.Array:
    if isinstance(response, pa.Table) and name in response.column_names:
        return response[name].combine_chunks()
    if not isinstance(response, pd.DataFrame) or name not in response.columns:
        return pa.nulls(num_rows)
    try:
        return pa.chunked_array([pa.array(response[name])]).combine_chunks()
    except (pa.ArrowException, OverflowError):
        return pa.array(response[name].map(str, na_action="ignore"), pa.string())


def _cast_column(values: pa.Array, data_type: pa.DataType) -> tuple[pa.Array, pa.Array]:
    try:
        return values.cast(data_type), pa.nulls(len(values), pa.string())
    except pa.ArrowInvalid:
        strings = values.cast(pa.string())
    cleaned = pc.utf8_trim_whitespace(strings)
    if pa.types.is_integer(data_type):
        cleaned = pc.replace_substring_regex(cleaned, r"\.0$", "")
    encoded = cleaned.dictionary_encode()
    typed = _cast_or_null(encoded.dictionary, data_type).take(encoded.indices)
    return typed, pc.if_else(typed.is_null(), strings, None)


def _cast_or_null(strings: pa.Array, data_type: pa.DataType) -> pa.Array:
    """Cast strings, recursively bisecting the array to isolate and null unparseable values."""
    try:
        return strings.cast(data_type)
    except pa.ArrowInvalid:
        if len(strings) == 1:
            return pa.nulls(1, data_type)
    mid = len(strings) // 2
    return pa.concat_arrays(
        [
            _cast_or_null(strings[:mid], data_type),
            _cast_or_null(strings[mid:], data_type),
        ]
    )
