"""DuckDB reference queries for the expected output of the data quality jobs."""

from __future__ import annotations

import string

from windrow.sql_parts import (
    COMPANY_FIELDS,
    DATED_EVENTS,
    DATED_UNLOCKS,
    EXCHANGE_RANK,
    OFFICER_KEY,
    SECURITY_FIELDS,
    UNLOCK_FIELDS,
    UNLOCK_KEY,
    market_date_sql,
    parse_date_sql,
)

VALIDATE_UNLOCKS_SQL = f"""
SELECT row_seq, concat_ws(',',
    if(regexp_full_match(ts_code, '[0-9]+[.](SH|SZ|BJ)'), NULL, 'bad_code'),
    if({parse_date_sql("float_date")} ISNULL, 'bad_float_date', NULL),
    if(ann_date <> '' AND {parse_date_sql("ann_date")} ISNULL, 'bad_ann_date', NULL),
    if(holder_name <> '', NULL, 'no_holder'),
    if(float_share <= 0 OR NOT isfinite(float_share), 'bad_shares', NULL),
    if(float_ratio NOT BETWEEN 0 AND 100, 'bad_ratio', NULL)
) AS faults
FROM share_float WHERE faults <> ''
"""


def _column_profile_sql(table: str, column: str) -> str:
    is_numeric = column in ("reg_capital", "employees", "float_share", "float_ratio")
    length_sql = "NULL::INT" if is_numeric else f"length({column})::INT"
    invalid_count_sql = (
        f"count(*) FILTER ({column} <> '' AND {parse_date_sql(column)} ISNULL)"
    )
    return f"""
SELECT '{table}' AS dataset, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(*) FILTER ({length_sql} = 0) AS empty_count,
       count(DISTINCT {column}) AS distinct_count, max({length_sql}) AS max_length,
       {invalid_count_sql if column.endswith("_date") else "NULL::BIGINT"} AS invalid_dates
FROM {table}
"""


COLUMN_PROFILE_SQL = "UNION ALL".join(
    _column_profile_sql(table, column)
    for table, columns in {
        "stock_basic": SECURITY_FIELDS,
        "stock_company": COMPANY_FIELDS,
        "stk_managers": f"{OFFICER_KEY}, gender, resume",
        "share_float": UNLOCK_FIELDS,
    }.items()
    for column in columns.split(", ")
)

ORPHAN_EVENTS_SQL = f"""
WITH current_codes AS (
    SELECT ts_code FROM stock_basic WHERE pulled_at = (SELECT max(pulled_at) FROM stock_basic)
), codes AS (
    SELECT 'stk_managers' AS dataset, ts_code, count(*) AS row_count FROM stk_managers GROUP BY 2
    UNION ALL
    SELECT 'share_float', ts_code, count(*) FROM share_float GROUP BY 2
)
SELECT *, CASE WHEN coalesce(ts_code, '') = '' THEN 'missing'
               WHEN translate(trim(ts_code, ' '), '{string.ascii_lowercase}',
                              '{string.ascii_uppercase}') IN (FROM current_codes) THEN 'misspelt'
               WHEN ts_code IN (SELECT ts_code FROM stock_basic) THEN 'dropped'
               ELSE 'unknown' END AS reason
FROM codes ANTI JOIN current_codes USING (ts_code)
"""

EXCHANGE_CLASHES_SQL = f"""
SELECT pulled_at, ts_code, string_agg(exchange, ',' ORDER BY {EXCHANGE_RANK}) AS shards,
       arg_max(exchange, {EXCHANGE_RANK}) AS winning_shard, sum(n)::BIGINT AS row_count
FROM (SELECT pulled_at, ts_code, exchange, count(*) AS n FROM stock_company GROUP BY ALL)
WHERE {EXCHANGE_RANK} > 0 GROUP BY ALL HAVING count(*) > 1
"""

UNLOCK_REVISIONS_SQL = f"""
SELECT row_seq, lag(row_seq) OVER versions AS previous_row_seq,
       row_number() OVER versions AS version_no, ts_code,
       lag(float_share) OVER versions AS old_share, float_share AS new_share,
       lag(float_ratio) OVER versions AS old_ratio, float_ratio AS new_ratio,
       published_at < lag(published_at) OVER versions AS published_earlier
FROM share_float
WINDOW versions AS (PARTITION BY {UNLOCK_KEY} ORDER BY row_seq)
QUALIFY version_no > 1
    AND (old_share IS DISTINCT FROM new_share OR old_ratio IS DISTINCT FROM new_ratio)
"""

# The exact counts that estimate_distinct_keys approximates.
EXACT_DISTINCT_KEYS_SQL = f"""
SELECT period, count(*) AS row_count, count(DISTINCT ({UNLOCK_KEY})) AS keys,
       count(DISTINCT holder_name) AS holders
FROM (SELECT *, unnest([float_date[:6], float_date[:4], 'all']) AS period FROM {DATED_UNLOCKS})
GROUP BY period
"""

APPROX_PUBLICATION_LAG_SQL = f"""
WITH lags AS (
    SELECT dataset, year(day)::INT AS event_year, ({market_date_sql("published_at")} - day)::INT AS lag,
           cume_dist() OVER (PARTITION BY dataset, event_year ORDER BY lag) AS reached
    FROM {DATED_EVENTS}
)
SELECT dataset, event_year, count(*) AS row_count, max(lag) AS max_lag,
       min(lag) FILTER (reached >= 0.5) AS p50, min(lag) FILTER (reached >= 0.9) AS p90,
       min(lag) FILTER (reached >= 0.99) AS p99
FROM lags GROUP BY ALL
"""

HEAVY_SECURITIES_SQL = f"""
SELECT year(day)::INT AS event_year, ts_code,
       (sum(count(*)) OVER (PARTITION BY event_year))::BIGINT AS year_rows, count(*) AS approx_rows
FROM {DATED_UNLOCKS} WHERE ts_code NOTNULL GROUP BY event_year, ts_code
QUALIFY approx_rows * 50 >= year_rows
"""
