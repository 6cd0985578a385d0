"""Validate the JSON state files in output folders before resuming loads from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    lit,
    regexp_extract,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)

from windrow.datasets import EVENT_PRESETS, EventDataset
from windrow.folders.listing import select_window_files
from windrow.functions.dates import is_invalid_date, parse_yyyymmdd
from windrow.functions.values import prevent_inlining
from windrow.operators.union import union_by_name

# State file fields: the watermark (a YYYYMMDD string) and the counters, mapped to column names.
_WATERMARK_FIELD = "last_end_date"
_COUNTER_COLUMNS = {"windows": "window_count", "rows": "row_count"}


def validate_state_files(files: DataFrame) -> DataFrame:
    """Return one row per state file, with a ``status`` of ``ok``, ``no_mark`` or ``corrupt``.

    ``mark_ahead`` flags a watermark later than ``last_file_end``, the end of the folder's last
    stored window. Resuming from such a watermark would leave a gap.
    """
    states = _parse_state_files(files, EVENT_PRESETS).drop("readable_mark")
    join_keys = ["folder_id", "dataset"]
    end_dates = (
        select_window_files(files)
        .groupBy(*join_keys)
        .agg(F.max("window_end").alias("last_file_end"))
    )
    is_ahead = isnotnull(_WATERMARK_FIELD) & coalesce(
        col("last_file_end") < col(_WATERMARK_FIELD), lit(True)
    )
    return states.join(end_dates, join_keys, "left").withColumn("mark_ahead", is_ahead)


def check_watermarks(files: DataFrame, dataset: EventDataset) -> DataFrame:
    """Return each folder's saved ``last_end_date``, if it can be parsed, and a ``finding``.

    The finding is ``damaged_state`` for a corrupt state file. Otherwise it is ``mark_ahead`` or
    ``mark_behind`` if the watermark differs from ``last_file_end``, and null if they match.
    """
    end_dates = select_window_files(files, [dataset]).select("folder_id", "window_end")
    combined_df = union_by_name(
        [files.select("folder_id"), end_dates, _parse_state_files(files, [dataset])]
    )
    watermark = F.max("readable_mark")
    last_file_end = F.max("window_end")
    finding = (
        when(F.max("status") == "corrupt", "damaged_state")
        .when(watermark.eqNullSafe(last_file_end), None)
        .when(greatest(watermark, last_file_end) == watermark, "mark_ahead")
        .otherwise("mark_behind")
    )
    agg_exprs = (
        watermark.alias(_WATERMARK_FIELD),
        last_file_end.alias("last_file_end"),
        finding.alias("finding"),
    )
    return combined_df.groupBy("folder_id").agg(*agg_exprs)


def _parse_state_files(files: DataFrame, datasets: Sequence[EventDataset]) -> DataFrame:
    paths = [f"state/{dataset.name}.json" for dataset in datasets]
    parsed_df = files.filter(col("path").isin(paths)).select(
        "folder_id",
        regexp_extract("path", r"state/(.*)\.json", 1).alias("dataset"),
        prevent_inlining(_parse_strict_json(col("content").cast("string"))).alias(
            "state"
        ),
    )
    watermark_text = when(
        _is_null_or_type(_WATERMARK_FIELD, "STRING"),
        _get_state_field(_WATERMARK_FIELD, "string"),
    )
    is_valid = (
        schema_of_variant("state").startswith("OBJECT")
        & _is_null_or_type(_WATERMARK_FIELD, "VOID", "STRING")
        & ~is_invalid_date(watermark_text)
    )
    for field in _COUNTER_COLUMNS:
        is_valid &= _is_null_or_type(field, "BIGINT")
    status = when(
        is_valid, when(watermark_text != "", "ok").otherwise("no_mark")
    ).otherwise("corrupt")
    return parsed_df.select(
        "folder_id",
        "dataset",
        status.alias("status"),
        parse_yyyymmdd(watermark_text).alias("readable_mark"),
        when(is_valid, parse_yyyymmdd(watermark_text)).alias(_WATERMARK_FIELD),
        *[
            when(is_valid, zeroifnull(_get_state_field(field, "bigint"))).alias(
                col_name
            )
            for field, col_name in _COUNTER_COLUMNS.items()
        ],
    )


def _parse_strict_json(text: Column) -> Column:
    """Parse the text as exactly one JSON value, or return null.

    Spark's parser ignores trailing content after the first value. To reject it, require the text
    to parse both inside an array and inside an object, which only a single value does.
    """
    in_array = try_parse_json(concat(lit("["), text, lit("]")))
    in_object = try_parse_json(concat(lit('{"value":'), text, lit("}")))
    return when(in_array.isNotNull() & in_object.isNotNull(), try_parse_json(text))


def _get_state_field(name: str, sql_type: str) -> Column:
    return try_variant_get("state", f"$.{name}", sql_type)


def _is_null_or_type(field: str, *json_types: str) -> Column:
    value = _get_state_field(field, "variant")
    return value.isNull() | schema_of_variant(value).isin(*json_types)
