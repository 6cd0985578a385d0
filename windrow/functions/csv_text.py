"""Split a column of CSV text into records and fields.

Spark's CSV reader and ``from_csv`` apply one header to all files by position. These expressions
parse each file with its own header while staying in the JVM. The regexes never backtrack, so they
run in linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    element_at,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A quote is special only at the start of a field. A CR without an LF is not a line terminator.
_QUOTED_BODY_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:"{_QUOTED_BODY_PATTERN}"?+)?+{_UNQUOTED_PATTERN}'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"

_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|(?i:inf(?:inity)?+))\s*+\z"


def strip_bom(text: Column) -> Column:
    """Remove a leading byte order mark."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def first_line(text: Column) -> Column:
    """Return the text before the first LF or CRLF, without a byte order mark."""
    return regexp_extract(strip_bom(text), r"\A(?:[^\r\n]++|\r(?!\n))*+", 0)


def first_record(text: Column) -> Column:
    """Return the first record without parsing the rest, or an empty string if there is none."""
    return regexp_extract(strip_bom(text), rf"\A(?:\r?\n)*+{_RECORD_PATTERN}", 1)


def split_records(text: Column) -> Column:
    """Split a file into its header and records, skipping blank lines.

    An unclosed quote consumes the rest of the file.
    """
    records = regexp_extract_all(strip_bom(text), lit(_RECORD_PATTERN), 1)
    return array_remove(records, "")


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes."""
    quoted_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def has_unclosed_quote(fields: Column) -> Column:
    """Return true if the last field from :func:`split_fields` has an unclosed quote."""
    return element_at(fields, -1).rlike(rf'\A"{_QUOTED_BODY_PATTERN}\z')


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Any text after the closing quote is kept unchanged."""
    quoted, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_BODY_PATTERN})"?(.*)', n)
        for n in (1, 2)
    )
    unquoted = concat(replace(quoted, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def cast_to_declared_type(text: Column, name: str, sql_type: str) -> Column:
    """Cast a field to its declared type. Empty strings and invalid numbers become null.

    Tools that infer types write integer and ``*_date`` columns as ``20240101.0`` when the column
    has missing values. That ``.0`` suffix is stripped; all other text is left unchanged.
    """
    if name.endswith("_date") or sql_type in ("int", "bigint"):
        text = regexp_replace(text, r"\.0\z", "")
    if sql_type == "string":
        return when(text != "", text)
    if sql_type in ("float", "double"):
        text = when(text.rlike(_DECIMAL_PATTERN), text)
    return text.try_cast(sql_type)
