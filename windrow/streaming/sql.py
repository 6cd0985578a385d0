"""DuckDB reference queries for each streaming job's result after all input is processed."""

from __future__ import annotations

from windrow.folders.sql import RANKED_OFFICERS
from windrow.sql_parts import (
    COVERED_DAYS,
    DATED_UNLOCKS,
    LAST_KNOWN_SECURITIES,
    LATEST_UNLOCKS,
    OFFICER_KEY,
    SECURITY_FIELDS,
    UNLOCK_FIELDS,
    UNLOCK_KEY,
    latest_per_key_sql,
)

STREAM_CONSOLIDATE_SQL = f"SELECT row_seq, {UNLOCK_FIELDS} FROM {LATEST_UNLOCKS}"

STREAM_RAW_FILE_INGEST_SQL = f"""
SELECT folder_id, path, record_no, {OFFICER_KEY}, gender, resume
FROM {RANKED_OFFICERS} WHERE survives
"""

STREAM_SECURITY_UPSERT_SQL = f"""
SELECT {SECURITY_FIELDS}, min(pulled_at) OVER (PARTITION BY ts_code) AS first_seen,
       pulled_at AS last_seen, pulled_at = max(pulled_at) OVER () AS in_latest_pull
FROM stock_basic WHERE ts_code NOTNULL {latest_per_key_sql("ts_code", "pulled_at DESC, row_seq DESC")}
"""

STREAM_WINDOW_OVERFLOW_SQL = f"""
SELECT DATE '2019-01-01' + 7 * floor((day - DATE '2019-01-01') / 7)::INT AS window_start,
       window_start + 6 AS window_end, count(*) AS row_count, count(*) >= 5500 AS overflow,
       max(published_at) AS last_published_at
FROM {DATED_UNLOCKS} GROUP BY window_start
"""

STREAM_LOAD_PROGRESS_SQL = f"""
SELECT store_id, dataset, min(day) AS first_day, max(day) AS last_day,
       min(day) FILTER (next_day IS DISTINCT FROM day + 1) AS complete_through,
       count(*)::INT AS covered_days
FROM (
    SELECT *, lead(day) OVER (PARTITION BY store_id, dataset ORDER BY day) AS next_day
    FROM {COVERED_DAYS}
)
GROUP BY ALL
"""

STREAM_UNLOCK_ALERTS_SQL = f"""
SELECT DISTINCT {UNLOCK_KEY}, name, industry
FROM {DATED_UNLOCKS} LEFT JOIN {LAST_KNOWN_SECURITIES} USING (ts_code)
WHERE float_ratio BETWEEN 5 AND 100
"""

STREAM_CALL_HEALTH_SQL = """
SELECT store_id, date_trunc('minute', started_at) - to_minutes(back) AS window_start,
       count(*) AS call_count, count(error) AS failed_calls,
       count(error) / count(*) AS failure_rate, max(latency_ms) AS max_latency_ms
FROM (SELECT *, unnest(range(5)) AS back FROM (SELECT DISTINCT * FROM call_log))
GROUP BY ALL
"""
