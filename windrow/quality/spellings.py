"""Detect orphaned codes and spelling variants that fail an exact match."""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    min_by,
    pandas_udf,
    struct,
    translate,
    trim,
    when,
)

from windrow.functions.values import empty_as_null, prevent_inlining


def find_orphans(codes: DataFrame, securities: DataFrame) -> DataFrame:
    """Return the distinct ``ts_code`` values absent from the latest securities pull.

    The ``reason`` column is ``missing`` (null or empty), ``misspelt`` (matches a current code after
    trimming and uppercasing), ``dropped`` (only in an earlier pull) or ``unknown``.
    """
    latest_pull = securities.agg(F.max("pulled_at")).scalar()
    known_codes = securities.groupBy("ts_code").agg(
        F.max("pulled_at").alias("last_seen")
    )
    known_codes = known_codes.select(
        "ts_code", (col("last_seen") == latest_pull).alias("is_current")
    )
    normalized_code = translate(
        trim("ts_code"), string.ascii_lowercase, string.ascii_uppercase
    )
    reason = (
        when(empty_as_null("ts_code").isNull(), "missing")
        .when(col("repaired_is_current"), "misspelt")
        .when(isnotnull("is_current"), "dropped")
        .otherwise("unknown")
    )
    return (
        codes.join(known_codes, "ts_code", "left")
        .where(~col("is_current").eqNullSafe(True))
        .withColumn("repaired", normalized_code)
        .join(known_codes.toDF("repaired", "repaired_is_current"), "repaired", "left")
        .select(*codes.columns, reason.alias("reason"))
    )


def find_variants(df: DataFrame, column: str) -> DataFrame:
    """Return spellings in ``column`` that share a ``normal_form``, with the most frequent one."""
    spellings = (
        df.where(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
        .withColumn("normal_form", prevent_inlining(normalize_name(col(column))))
        .where(col("normal_form") != "")
    )
    # The aggregation and the join reuse this shuffle, so each spelling is normalized only once.
    spellings = spellings.repartition("normal_form")
    form_stats = spellings.groupBy("normal_form").agg(
        count("*").alias("spellings"),
        min_by(column, struct(-col("row_count"), column)).alias("preferred_name"),
    )
    variants = spellings.join(form_stats.where(col("spellings") > 1), "normal_form")
    return variants.select(column, "normal_form", "row_count", "preferred_name")


def normalize_name(name: Column) -> Column:
    """Apply Unicode NFKC normalization, remove spaces and lowercase ASCII letters."""

    # Spark has no built-in Unicode normalization.
    @pandas_udf("string")
    def nfkc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKC")

    return translate(nfkc(name), string.ascii_uppercase + " ", string.ascii_lowercase)
