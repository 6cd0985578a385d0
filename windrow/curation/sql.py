"""DuckDB reference queries for the expected output of the curation jobs."""

from __future__ import annotations

from windrow.sql_parts import (
    COMPANY_FIELDS,
    DATED_OFFICERS,
    DATED_UNLOCKS,
    OFFICER_KEY,
    UNLOCK_FIELDS,
    UNLOCK_KEY,
    latest_per_key_sql,
    market_date_sql,
    parse_date_sql,
)

DEDUP_KEEP_LAST_SQL = f"""
SELECT row_seq, {UNLOCK_FIELDS}, count(*) OVER (PARTITION BY {UNLOCK_KEY}) AS version_count
FROM share_float {latest_per_key_sql(UNLOCK_KEY)}
"""

DEDUP_AVAILABLE_KEYS_SQL = """
SELECT row_seq, ts_code, float_date, float_share, float_ratio, merged_events
FROM share_float JOIN (
    SELECT max(row_seq) AS row_seq,
           count(DISTINCT (holder_name, share_type, ann_date)) AS merged_events
    FROM share_float GROUP BY ts_code, float_date
) USING (row_seq)
"""

LINEAGE_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY window_start, row_seq) AS position, *
FROM (
    SELECT date_trunc('month', day)::DATE AS window_start, row_seq, {OFFICER_KEY}
    FROM {DATED_OFFICERS} {latest_per_key_sql(OFFICER_KEY)}
)
"""

_DATE_COLUMNS = ("ann_date", "begin_date", "end_date")
_INVALID_DATE_EXPRS = ", ".join(
    f"if(m.{c} <> '' AND {parse_date_sql(f'm.{c}')} ISNULL, '{c}', NULL)"
    for c in _DATE_COLUMNS
)

NORMALIZE_DATES_SQL = f"""
SELECT row_seq, {", ".join(f"{parse_date_sql(column)} AS {column}" for column in _DATE_COLUMNS)},
       nullif(concat_ws(',', {_INVALID_DATE_EXPRS}), '') AS bad_columns
FROM stk_managers m
"""

BUSINESS_DATE_SQL = f"""
SELECT row_seq, {market_date_sql("published_at")} AS business_date,
       (business_date - {parse_date_sql("ann_date")})::INT AS lag_days
FROM stk_managers
"""

CURATED_UPSERT_SQL = f"""
WITH sides AS (
    SELECT *, published_at >= TIMESTAMP '2024-01-01' AS in_batch FROM share_float
    {latest_per_key_sql(f"in_batch, {UNLOCK_KEY}")}
)
SELECT row_seq, {UNLOCK_FIELDS},
       CASE WHEN NOT in_batch THEN 'kept'
            WHEN lag(row_seq) OVER versions ISNULL THEN 'inserted'
            WHEN lag(float_share) OVER versions IS DISTINCT FROM float_share
              OR lag(float_ratio) OVER versions IS DISTINCT FROM float_ratio THEN 'updated'
            ELSE 'repeated' END AS action
FROM sides
WINDOW versions AS (PARTITION BY {UNLOCK_KEY} ORDER BY in_batch)
{latest_per_key_sql(UNLOCK_KEY, "in_batch DESC")}
"""

_CSV_ROUND_TRIP_EXPRS = ", ".join(
    (
        column
        if column in ("reg_capital", "employees")
        else f"nullif({column}, '') AS {column}"
    )
    for column in COMPANY_FIELDS.split(", ")
)

COMPANY_CSV_EXPORT_SQL = f"SELECT row_seq, {_CSV_ROUND_TRIP_EXPRS} FROM stock_company"

RANGE_EXTRACT_SQL = f"""
SELECT row_seq, ts_code, float_date, holder_name, float_share
FROM {DATED_UNLOCKS} WHERE day BETWEEN DATE '2019-01-01' AND DATE '2024-12-31'
"""
