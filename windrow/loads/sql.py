"""DuckDB reference queries for the expected output of the load jobs."""

from __future__ import annotations

from windrow.sql_parts import (
    COMPANY_FIELDS,
    DATED_OFFICERS,
    DATED_UNLOCKS,
    EXCHANGE_RANK,
    OFFICER_KEY,
    SECURITY_FIELDS,
    UNLOCK_FIELDS,
    UNLOCK_KEY,
    window_counts_sql,
    latest_per_key_sql,
    market_date_sql,
    split,
    stored_rows_sql,
    windows,
)

_LATEST_WINDOW_ORDER = "window_start DESC, window_end DESC"
_STORED_UNLOCK_COLUMNS = f"window_start, window_end, row_seq, {UNLOCK_FIELDS}"


def _unlocks_where(condition: str) -> str:
    return f"(FROM {DATED_UNLOCKS} WHERE {condition})"


def _adaptive_load_sql(
    rows_sql: str, start: str = "2019-01-01", end: str = "2024-12-31"
) -> str:
    return stored_rows_sql(
        rows_sql, UNLOCK_KEY, split(windows("week", start, end), rows_sql)
    )


def _load_as_of_end_sql(start: str, end: str) -> str:
    return _adaptive_load_sql(
        _unlocks_where(f"{market_date_sql('published_at')} <= '{end}'"), start, end
    )


def _event_totals_sql(
    dataset_name: str, rows_sql: str, key: str, windows_sql: str
) -> str:
    csv_normalized_key = ", ".join(
        f"nullif({column}, '')" for column in key.split(", ")
    )
    return f"""
SELECT '{dataset_name}', (SELECT count(*) FROM {windows_sql}), count(*), (SELECT count(*) FROM {windows_sql}),
       count(DISTINCT ({csv_normalized_key})), DATE '2024-12-31'
FROM {stored_rows_sql(rows_sql, key, windows_sql)}"""


_LATEST_SECURITIES = (
    "stock_basic WHERE pulled_at = (SELECT max(pulled_at) FROM stock_basic)"
)

COMPANY_SNAPSHOT_LOAD_SQL = f"""
SELECT {market_date_sql("pulled_at")} AS run_date, {COMPANY_FIELDS}
FROM stock_company
WHERE pulled_at = (SELECT max(pulled_at) FROM stock_company) AND {EXCHANGE_RANK} > 0
{latest_per_key_sql("ts_code", f"{EXCHANGE_RANK} DESC, row_seq DESC")}
"""

BACKFILL_ALL_SQL = f"""
SELECT 'stock_basic' AS dataset, 1::BIGINT AS window_count, count(*) AS row_count,
       2::BIGINT AS file_count, count(*) AS curated_rows, NULL::DATE AS last_end_date
FROM (SELECT DISTINCT ts_code FROM {_LATEST_SECURITIES})
UNION ALL
SELECT 'stock_company', 3, count(*), 2, count(*), NULL FROM ({COMPANY_SNAPSHOT_LOAD_SQL})
UNION ALL {_event_totals_sql("stk_managers", DATED_OFFICERS, OFFICER_KEY, windows("month"))}
UNION ALL
{_event_totals_sql("share_float", DATED_UNLOCKS, UNLOCK_KEY, split(windows("week"), DATED_UNLOCKS))}
"""

SECURITIES_SNAPSHOT_LOAD_SQL = f"""
WITH runs AS (
    SELECT *, {market_date_sql("pulled_at")} AS run_date
    FROM stock_basic {latest_per_key_sql("pulled_at, ts_code")}
)
SELECT 'raw' AS zone, run_date, {SECURITY_FIELDS} FROM runs
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY run_date)
UNION ALL
SELECT 'curated', run_date, {SECURITY_FIELDS} FROM runs QUALIFY pulled_at = max(pulled_at) OVER ()
"""

STATUS_FILTERED_SNAPSHOT_SQL = f"""
SELECT {SECURITY_FIELDS} FROM {_LATEST_SECURITIES} AND list_status = 'L' {latest_per_key_sql("ts_code")}
"""

MANAGERS_WINDOW_LOAD_SQL = f"""
SELECT window_start, window_end, row_seq, {OFFICER_KEY}
FROM {stored_rows_sql(DATED_OFFICERS, OFFICER_KEY, windows("month", "2020-03-14", "2025-03-14"))}
"""

UNLOCKS_ADAPTIVE_LOAD_SQL = (
    f"SELECT {_STORED_UNLOCK_COLUMNS} FROM {_adaptive_load_sql(DATED_UNLOCKS)}"
)

_UNLOCKS_BEFORE_2024 = _unlocks_where("published_at < TIMESTAMP '2024-01-01'")

UNLOCKS_CONSOLIDATE_SQL = f"""
SELECT {_STORED_UNLOCK_COLUMNS} FROM (
    FROM {stored_rows_sql(_UNLOCKS_BEFORE_2024, UNLOCK_KEY, windows("week", "2019-01-04", "2025-03-31"))}
    UNION ALL
    FROM {stored_rows_sql(DATED_UNLOCKS, UNLOCK_KEY, windows("week"))}
)
{latest_per_key_sql(UNLOCK_KEY, _LATEST_WINDOW_ORDER)}
"""

CUSTOM_FIELDS_CONSOLIDATE_SQL = f"""
WITH first_loads AS (
    SELECT window_start, window_end, min(run) AS run FROM (
        SELECT *, 1 AS run FROM {windows("month", "2019-01-01", "2022-12-31")}
        UNION ALL SELECT *, 2 FROM {windows("month", "2021-06-15", "2024-12-31")}
        UNION ALL SELECT *, 3 FROM {windows("month", "2024-03-10", "2025-03-31")}
    )
    GROUP BY ALL
)
SELECT window_start, window_end, row_seq, {OFFICER_KEY},
       if(run >= 2, gender, NULL) AS gender, if(run = 3, resume, NULL) AS resume
FROM {DATED_OFFICERS} JOIN first_loads ON day BETWEEN window_start AND window_end
{latest_per_key_sql(OFFICER_KEY, f"{_LATEST_WINDOW_ORDER}, row_seq DESC")}
"""

RESUME_LOAD_SQL = f"""
SELECT 1::BIGINT AS run_seq, {_STORED_UNLOCK_COLUMNS} FROM {_load_as_of_end_sql("2019-01-01", "2021-12-15")}
UNION ALL SELECT 2, {_STORED_UNLOCK_COLUMNS} FROM {_load_as_of_end_sql("2021-12-16", "2023-06-09")}
UNION ALL SELECT 3, {_STORED_UNLOCK_COLUMNS} FROM {_load_as_of_end_sql("2023-06-10", "2024-12-31")}
"""

_UNLOCKS_BEFORE_JULY_2024 = _unlocks_where("published_at < TIMESTAMP '2024-07-01'")

FORCE_RELOAD_SQL = f"""
SELECT run_seq, {_STORED_UNLOCK_COLUMNS} FROM (
    SELECT 1::BIGINT AS run_seq, *
    FROM {_adaptive_load_sql(_UNLOCKS_BEFORE_JULY_2024)}
    ANTI JOIN {split(windows("week"), DATED_UNLOCKS)} USING (window_start, window_end)
    UNION ALL
    SELECT 2, * FROM {_adaptive_load_sql(DATED_UNLOCKS)}
)
{latest_per_key_sql(UNLOCK_KEY, _LATEST_WINDOW_ORDER)}
"""

STALE_WINDOW_RELOAD_SQL = f"""
WITH planned AS MATERIALIZED {split(windows("week"), _UNLOCKS_BEFORE_JULY_2024)}, versions AS (
    SELECT window_start, window_end, count(*) FILTER (old) AS was, count(*) FILTER (NOT old) AS now
    FROM (
        SELECT *, true AS old FROM {stored_rows_sql(_UNLOCKS_BEFORE_JULY_2024, UNLOCK_KEY, "planned")}
        UNION ALL
        SELECT *, false FROM {stored_rows_sql(DATED_UNLOCKS, UNLOCK_KEY, "planned")}
    )
    GROUP BY window_start, window_end, {UNLOCK_FIELDS}
)
SELECT window_start, window_end, sum(was)::BIGINT AS stored_rows, sum(now)::BIGINT AS source_rows
FROM versions GROUP BY window_start, window_end HAVING bool_or(was <> now)
"""

_RELOADED_WINDOWS = split(windows("week", "2024-01-02"), DATED_UNLOCKS)

RELOAD_CHANGE_FEED_SQL = f"""
WITH earlier AS MATERIALIZED {_adaptive_load_sql(_UNLOCKS_BEFORE_JULY_2024)}, later AS (
    FROM (
        FROM earlier ANTI JOIN {_RELOADED_WINDOWS} USING (window_start, window_end)
        UNION ALL
        FROM {stored_rows_sql(DATED_UNLOCKS, UNLOCK_KEY, _RELOADED_WINDOWS)}
    )
    {latest_per_key_sql(UNLOCK_KEY, _LATEST_WINDOW_ORDER)}
)
SELECT CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(old) THEN 'removed' ELSE 'added' END
           AS change_type,
       {UNLOCK_KEY},
       max(float_share) FILTER (old) AS old_float_share,
       max(float_ratio) FILTER (old) AS old_float_ratio,
       max(float_share) FILTER (NOT old) AS new_float_share,
       max(float_ratio) FILTER (NOT old) AS new_float_ratio
FROM (SELECT *, true AS old FROM earlier UNION ALL SELECT *, false FROM later)
GROUP BY {UNLOCK_KEY}
HAVING count(*) = 1 OR old_float_share IS DISTINCT FROM new_float_share
    OR old_float_ratio IS DISTINCT FROM new_float_ratio
"""

RERUN_SKIP_STORED_SQL = f"""
WITH planned AS (
    SELECT 1::BIGINT AS run_seq, * FROM {window_counts_sql(windows("week", end="2023-06-30"), DATED_UNLOCKS)}
    UNION ALL
    SELECT unnest([2, 3]), * FROM {window_counts_sql(windows("week"), DATED_UNLOCKS)}
), wanted AS (
    SELECT run_seq, window_start, window_end, overflow FROM planned
    UNION ALL
    SELECT run_seq, window_start + n::INT, window_start + n::INT, false
    FROM (SELECT *, unnest(range(window_end - window_start + 1)) AS n FROM planned WHERE overflow)
), done AS (
    SELECT *,
           NOT overflow
               AND run_seq = min(run_seq) OVER (PARTITION BY window_start, window_end) AS new,
           (SELECT count(DISTINCT ({UNLOCK_KEY})) FROM {DATED_UNLOCKS}
            WHERE day BETWEEN window_start AND window_end) AS keys
    FROM wanted
)
SELECT run_seq, count(*) FILTER (NOT overflow) AS window_count, count(*) FILTER (new) AS file_count,
       count(*) FILTER (new OR overflow) AS fetch_count, sum(if(new, keys, 0))::BIGINT AS row_count,
       last_value(max(window_end) FILTER (new OR overflow) IGNORE NULLS) OVER (ORDER BY run_seq)
           AS last_end_date
FROM done GROUP BY run_seq
"""

KEYLESS_LOAD_SQL = f"""
SELECT window_start, window_end, nullif(float_share, 'NaN') AS float_share,
       nullif(float_ratio, 'NaN') AS float_ratio, min(row_seq) AS first_row_seq
FROM {DATED_UNLOCKS} JOIN {windows("week")} ON day BETWEEN window_start AND window_end
GROUP BY 1, 2, 3, 4
"""

CUSTOM_DATASET_BACKFILL_SQL = f"""
WITH placed AS (
    SELECT *, window_start < window_end
              AND count(*) OVER (PARTITION BY window_start) >= (SELECT count(*) // 6 FROM events)
              AS overflow
    FROM events JOIN {windows("week", "2024-01-03", "2024-01-26")}
    ON ts::DATE BETWEEN window_start AND window_end
)
FROM (
    SELECT user_id, event_type, event_id, value,
           if(overflow, ts::DATE, window_start) AS window_start,
           if(overflow, ts::DATE, window_end) AS window_end
    FROM placed
)
{latest_per_key_sql("user_id, event_type", f"{_LATEST_WINDOW_ORDER}, event_id DESC, value DESC NULLS LAST")}
"""
