"""Column expression helpers for strings, numbers and label lists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    nullif,
    when,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Spark inlines a projected expression into every filter that references it, but does not inline
    generator output.
    """
    return explode(array(value))


def empty_as_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def is_positive(value: ColumnOrName) -> Column:
    """Return true for finite positive numbers. Spark orders NaN above infinity, so it is excluded."""
    value = as_column(value)
    return (value > 0) & (value < float("inf"))


def sum_positive(value: ColumnOrName) -> Column:
    """Aggregate function: sum the finite positive values, or return 0 if there are none."""
    return F.sum(when(is_positive(value), as_column(value)).otherwise(0.0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate function: sum ``value`` over rows matching ``condition``, defaulting to 0."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def value_counts(value: Column, at_most: int) -> Column:
    """Aggregate function: return an array of distinct values with their counts.

    The counts are exact for up to ``at_most`` distinct values, because the frequent-items sketch
    only approximates once it exceeds its capacity.
    """
    capacity = lit(at_most + 1)
    return call_function("approx_top_k", value, capacity, capacity)


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, comma-separated in order, or null if none match."""
    labels = [when(condition, lit(label)) for label, condition in conditions.items()]
    return nullif(concat_ws(",", *labels), lit(""))


def case_when(selector: ColumnOrName, cases: Mapping[str, Column]) -> Column:
    """Return the value in ``cases`` whose key equals ``selector``, or null if none matches."""
    selector = as_column(selector)
    return coalesce(*[when(selector == name, value) for name, value in cases.items()])


def fingerprint(*columns: ColumnOrName) -> Column:
    """Return a 64-bit hash of the column values and their null flags."""
    return xxhash64(*columns, *[isnull(column) for column in columns])
