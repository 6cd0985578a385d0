"""Row-level validation rules, and helpers to split a table into valid and quarantined rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from windrow.functions.dates import is_invalid_date, parse_yyyymmdd
from windrow.functions.values import (
    empty_as_null,
    prevent_inlining,
    is_positive,
    concat_matching_labels,
)
from windrow.storage.table import Table, replace_tables

# A security code: digits, a dot, and the suffix of the Shanghai, Shenzhen or Beijing exchange.
_SECURITY_CODE_PATTERN = r"\A[0-9]+\.(SH|SZ|BJ)\z"


def unlock_validation_rules() -> dict[str, Column]:
    """Return the failure conditions for share unlocks. Checks are case-sensitive and do not trim."""
    return {
        "bad_code": isnull("ts_code") | ~col("ts_code").rlike(_SECURITY_CODE_PATTERN),
        "bad_float_date": parse_yyyymmdd("float_date").isNull(),
        "bad_ann_date": is_invalid_date("ann_date"),
        "no_holder": empty_as_null("holder_name").isNull(),
        "bad_shares": ~is_positive("float_share"),
        "bad_ratio": ~col("float_ratio").between(0, 100),
    }


def split_valid_invalid(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Return valid rows, and invalid rows with their ``faults``. Rules that yield null pass."""
    validated = df.withColumn("faults", prevent_inlining(concat_matching_labels(rules)))
    return validated.filter(isnull("faults")).drop("faults"), validated.filter(
        isnotnull("faults")
    )


def write_validated(
    df: DataFrame, rules: Mapping[str, Column], output_dir: str
) -> DataFrame:
    """Write valid rows to ``clean`` and invalid rows to ``quarantine``, and read back the latter."""
    valid_df, invalid_df = split_valid_invalid(df, rules)
    clean_table = Table(df.sparkSession, f"{output_dir}/clean")
    quarantine_table = Table(df.sparkSession, f"{output_dir}/quarantine")
    replace_tables((quarantine_table, invalid_df), (clean_table, valid_df))
    return quarantine_table.read()
