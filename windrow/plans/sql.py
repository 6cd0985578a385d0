"""DuckDB reference queries for the planning jobs."""

from __future__ import annotations

from windrow.sql_parts import (
    COMMITTED_ENTRIES,
    DATED_EVENTS,
    DATED_OFFICERS,
    DATED_UNLOCKS,
    OFFICER_KEY,
    UNLOCK_KEY,
    window_counts_sql,
    latest_per_key_sql,
    market_date_sql,
    split,
    parse_date_sql,
    windows,
)

_RANGES = f"""(
    SELECT *, CASE WHEN start_date <> '' THEN {parse_date_sql("start_date")}
                   WHEN year(last_day) - coalesce(years, 5)::BIGINT BETWEEN 1 AND 9999
                   THEN (last_day - to_years(coalesce(years, 5)))::DATE END AS first_day
    FROM (
        SELECT *, coalesce(dataset IN ('stk_managers', 'share_float'), false) AS known_dataset,
               coalesce(grain IN ('day', 'week', 'month'), true) AS known_grain,
               if(end_date <> '', {parse_date_sql("end_date")}, {market_date_sql("submitted_at")}) AS last_day
        FROM load_requests
    )
)"""

RESOLVE_RANGES_SQL = f"""
SELECT request_id,
       CASE WHEN NOT known_dataset THEN 'bad_dataset'
            WHEN NOT known_grain THEN 'bad_grain'
            WHEN first_day ISNULL OR last_day ISNULL THEN 'bad_date'
            WHEN first_day > last_day THEN 'reversed'
            ELSE 'ok' END AS status,
       if(status = 'ok', first_day, NULL) AS range_start,
       if(status = 'ok', last_day, NULL) AS range_end,
       (range_end - range_start + 1)::INT AS day_count
FROM {_RANGES}
"""

PLAN_WINDOWS_SQL = f"""
WITH days AS (
    SELECT request_id, coalesce(grain, if(dataset = 'share_float', 'week', 'month')) AS grain,
           first_day, unnest(range(last_day - first_day + 1))::INT AS n
    FROM {_RANGES} WHERE known_dataset AND known_grain
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY min(n)))::INT AS window_no,
       grain, min(first_day + n) AS window_start, max(first_day + n) AS window_end
FROM days
GROUP BY request_id, grain,
         CASE grain WHEN 'day' THEN n WHEN 'week' THEN n // 7
                    ELSE date_diff('month', first_day, first_day + n) END
"""

PENDING_WINDOWS_SQL = f"""
SELECT request_id, window_start, window_end, count(entry_id) > 0 AS already_stored
FROM ({PLAN_WINDOWS_SQL})
JOIN load_requests USING (request_id)
LEFT JOIN (FROM load_manifest WHERE status = 'loaded')
    USING (store_id, dataset, window_start, window_end)
GROUP BY request_id, window_start, window_end, "force"
HAVING "force" OR NOT already_stored
"""

RESUME_RANGES_SQL = f"""
WITH marks AS (
    SELECT store_id, dataset, window_end AS mark FROM {COMMITTED_ENTRIES}
    {latest_per_key_sql("store_id, dataset", "run_seq DESC, window_end DESC")}
)
SELECT request_id, mark, if(resume AND mark >= first_day, mark + 1, first_day) AS effective_start,
       last_day AS range_end, greatest(last_day - effective_start + 1, 0)::INT AS days_left
FROM {_RANGES} LEFT JOIN marks USING (store_id, dataset)
WHERE known_dataset AND first_day <= last_day
"""

CALL_BUDGET_ESTIMATE_SQL = f"""
SELECT request_id, count(*) AS min_calls,
       (min_calls + sum(if(dataset = 'share_float' AND window_start < window_end,
                           window_end - window_start + 1, 0)))::BIGINT AS max_calls,
       0.3::DOUBLE * (min_calls - 1) AS min_seconds, 0.3::DOUBLE * (max_calls - 1) AS max_seconds
FROM ({PLAN_WINDOWS_SQL}) JOIN load_requests USING (request_id)
GROUP BY request_id
"""

WINDOW_OVERFLOW_SQL = f"""
SELECT 'week' AS grain, * FROM {window_counts_sql(windows("week"), DATED_UNLOCKS)}
UNION ALL
SELECT 'month', * FROM {window_counts_sql(windows("month"), DATED_UNLOCKS)}
"""

MONTH_SPLIT_PLAN_SQL = f"""
SELECT window_start, window_end, count(day) AS row_count, parent_start
FROM {split(windows("month", "2019-01-15", "2025-03-02"), DATED_UNLOCKS)}
LEFT JOIN {DATED_UNLOCKS} ON day BETWEEN window_start AND window_end
GROUP BY ALL
"""

TRUNCATION_AUDIT_SQL = f"""
SELECT dataset, day AS event_date, count(*) AS row_count, row_count >= 5500 AS maybe_truncated,
       greatest(row_count - 6000, 0) AS rows_over_cap
FROM {DATED_EVENTS} GROUP BY dataset, day
"""

BISECT_WINDOWS_SQL = f"""
WITH RECURSIVE days AS (
    SELECT day, count(*) AS n FROM {DATED_UNLOCKS} GROUP BY day
), tried(window_start, window_end, depth) AS (
    SELECT DATE '2019-01-01', DATE '2024-12-31', 0
    UNION ALL
    SELECT unnest([window_start, middle + 1]), unnest([middle, window_end]), depth + 1
    FROM (SELECT *, window_start + ((window_end - window_start) // 2)::INT AS middle FROM tried)
    WHERE window_start < window_end
      AND (SELECT sum(n) FROM days WHERE day BETWEEN window_start AND window_end) >= 5500
)
SELECT window_start, window_end, depth, coalesce(sum(n), 0)::BIGINT AS row_count,
       row_count >= 5500 AS still_full
FROM tried LEFT JOIN days ON day BETWEEN window_start AND window_end
GROUP BY window_start, window_end, depth
HAVING NOT still_full OR window_start = window_end
"""

PACK_WINDOWS_SQL = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT dataset, day, count(published_at) AS n
    FROM (
        SELECT unnest(['stk_managers', 'share_float']) AS dataset, window_start AS day
        FROM {windows("day")}
    )
    LEFT JOIN {DATED_EVENTS} USING (dataset, day)
    GROUP BY ALL
), packed(dataset, day, window_no, so_far) AS (
    SELECT dataset, day, 1, n FROM days WHERE day = DATE '2019-01-01'
    UNION ALL
    SELECT d.dataset, d.day, window_no + (so_far + n >= 5500)::INT,
           if(so_far + n >= 5500, n, so_far + n)
    FROM packed p JOIN days d ON d.dataset = p.dataset AND d.day = p.day + 1
)
SELECT dataset, window_no, min(day) AS window_start, max(day) AS window_end,
       max(so_far) AS row_count, row_count >= 5500 AS still_full
FROM packed GROUP BY dataset, window_no
"""


def _late_rows_sql(dataset_name: str, events_sql: str, key_sql: str, grain: str) -> str:
    return f"""
SELECT '{dataset_name}' AS dataset, window_start, window_end, count(*) AS row_count,
       count(*) FILTER (published_on > window_end) AS late_rows,
       count(DISTINCT ({key_sql})) - count(DISTINCT ({key_sql})) FILTER (published_on <= window_end)
           AS missed_keys,
       max(published_on) AS complete_on
FROM (SELECT *, {market_date_sql("published_at")} AS published_on FROM {events_sql})
JOIN {windows(grain)} ON day BETWEEN window_start AND window_end
GROUP BY window_start, window_end HAVING late_rows > 0
"""


LATE_ROW_RELOAD_PLAN_SQL = f"""
{_late_rows_sql("stk_managers", DATED_OFFICERS, OFFICER_KEY, "month")}
UNION ALL
{_late_rows_sql("share_float", DATED_UNLOCKS, UNLOCK_KEY, "week")}
"""
