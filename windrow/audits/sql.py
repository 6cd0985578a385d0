"""DuckDB SQL equivalents of the audit jobs."""

from __future__ import annotations

from windrow.sql_parts import COMMITTED_ENTRIES, COVERED_DAYS, latest_per_key_sql

HIGH_WATER_MARK_SQL = f"""
WITH marks AS (
    SELECT store_id, dataset, run_seq, window_end AS last_end_date,
           max(window_end) OVER (PARTITION BY store_id, dataset) AS furthest_end
    FROM {COMMITTED_ENTRIES} {latest_per_key_sql("store_id, dataset", "run_seq DESC, window_end DESC")}
)
SELECT marks.*, count(*) FILTER (status IN ('loaded', 'skipped')) AS window_count,
       coalesce(sum(rows_written) FILTER (status = 'loaded'), 0)::BIGINT AS row_count
FROM marks JOIN load_manifest USING (store_id, dataset, run_seq)
WHERE window_end <= last_end_date GROUP BY ALL
"""

RUN_SUMMARY_SQL = """
SELECT store_id, dataset, run_seq,
       count(*) FILTER (status IN ('loaded', 'skipped')) AS window_count,
       count(*) FILTER (status = 'loaded') AS file_count,
       count(*) FILTER (status = 'split') AS split_count,
       count(*) FILTER (status = 'failed') AS failed_count,
       coalesce(sum(rows_written) FILTER (status = 'loaded'), 0)::BIGINT AS row_count,
       coalesce(sum(rows_fetched - rows_written) FILTER (status = 'loaded'), 0)::BIGINT
           AS repeats_removed
FROM load_manifest GROUP BY ALL
"""

COVERAGE_GAPS_SQL = f"""
WITH steps AS (
    SELECT store_id, dataset, day + 1 AS gap_start,
           lead(day) OVER (PARTITION BY store_id, dataset ORDER BY day) - 1 AS gap_end
    FROM {COVERED_DAYS}
)
SELECT *, (gap_end - gap_start + 1)::INT AS gap_days,
       EXISTS (
           FROM load_manifest f
           WHERE f.status = 'failed' AND (f.store_id, f.dataset) = (s.store_id, s.dataset)
             AND greatest(window_start, gap_start) <= least(window_end, gap_end)
       ) AS has_failure
FROM steps s WHERE gap_start <= gap_end
"""

OVERLAPPING_WINDOWS_SQL = """
WITH stored AS (
    SELECT store_id, dataset, window_start AS first_day, window_end AS last_day, max(run_seq) AS run
    FROM load_manifest WHERE status = 'loaded' AND window_start <= window_end GROUP BY ALL
)
SELECT store_id, dataset, l.first_day AS loser_start, l.last_day AS loser_end,
       w.first_day AS winner_start, w.last_day AS winner_end,
       (least(l.last_day, w.last_day) - w.first_day + 1)::INT AS overlap_days,
       w.run < l.run AS stale_wins
FROM stored l JOIN stored w USING (store_id, dataset)
WHERE (w.first_day, w.last_day) > (l.first_day, l.last_day) AND overlap_days > 0
"""

FAILED_WINDOW_BACKLOG_SQL = f"""
WITH failed AS (
    SELECT store_id, dataset, window_start, window_end, count(*) AS failure_count,
           max(run_seq) AS last_run_seq
    FROM load_manifest WHERE status = 'failed' AND window_start <= window_end GROUP BY ALL
)
SELECT f.*, (window_end - window_start + 1 - count(day))::INT AS open_days
FROM failed f LEFT JOIN {COVERED_DAYS} c
ON f.store_id = c.store_id AND f.dataset = c.dataset AND run_seq > last_run_seq
   AND day BETWEEN window_start AND window_end
GROUP BY 1, 2, 3, 4, 5, 6
"""

SUSPECT_WINDOWS_SQL = f"""
WITH latest AS (
    FROM load_manifest WHERE status = 'loaded'
    {latest_per_key_sql("store_id, dataset, window_start, window_end", "run_seq DESC, entry_id DESC")}
)
SELECT entry_id, store_id, dataset, window_start, window_end,
       rows_fetched / (window_end - window_start + 1) AS rows_per_day,
       median(rows_per_day) OVER (PARTITION BY store_id, dataset) AS median_per_day
FROM latest WHERE rows_fetched NOTNULL AND window_start <= window_end
QUALIFY round(rows_per_day * 10 - median_per_day, 9) < 0
"""

REPAIR_REQUESTS_SQL = f"""
WITH drafts AS (
    SELECT store_id, dataset, 'gap' AS reason, strftime(gap_start, '%Y%m%d') AS start_date,
           strftime(gap_end, '%Y%m%d') AS end_date, NULL AS grain, false AS "force"
    FROM ({COVERAGE_GAPS_SQL})
    UNION ALL
    SELECT store_id, dataset, 'thin_window', strftime(window_start, '%Y%m%d'),
           strftime(window_end, '%Y%m%d'), if(window_end - window_start < 7, 'week', 'month'), true
    FROM ({SUSPECT_WINDOWS_SQL})
), latest AS (
    SELECT store_id, dataset, max(run_at) AS submitted_at FROM load_manifest GROUP BY ALL
)
SELECT ('0x' || md5(concat_ws('|', store_id, dataset, reason, start_date, end_date, submitted_at))
        [:15])::BIGINT AS request_id,
       store_id, dataset, start_date, end_date, NULL::INT AS years, grain, false AS resume,
       "force", submitted_at, reason
FROM drafts JOIN latest USING (store_id, dataset)
"""

RETRY_AUDIT_SQL = """
WITH requests AS (
    SELECT c.store_id, dataset, entry_id, count(*) AS calls, count(error) AS failures,
           max(attempt) AS last_attempt,
           sum(if(error NOTNULL AND attempt BETWEEN 1 AND 5, 2 ** attempt, 0)) AS waited
    FROM (SELECT DISTINCT * FROM call_log) c LEFT JOIN load_manifest USING (entry_id) GROUP BY ALL
)
SELECT store_id, dataset, count(*) AS request_count, sum(calls)::BIGINT AS call_count,
       sum(failures)::BIGINT AS failed_calls,
       count(*) FILTER (failures BETWEEN 1 AND calls - 1) AS recovered,
       count(*) FILTER (failures = calls AND last_attempt >= 6) AS exhausted,
       sum(waited)::BIGINT AS backoff_seconds
FROM requests GROUP BY ALL
"""

PACING_AUDIT_SQL = """
WITH calls AS (
    SELECT store_id,
           started_at - lag(started_at) OVER (PARTITION BY store_id ORDER BY started_at, call_id)
               < INTERVAL 300 MILLISECOND AS early,
           count(*) OVER (PARTITION BY store_id ORDER BY epoch_us(started_at)
                          RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_span
    FROM (SELECT DISTINCT * FROM call_log)
)
SELECT store_id, count(*) AS call_count, count(*) FILTER (early) AS early_calls,
       max(in_span) AS peak_per_minute, max(in_span) > 200 AS over_budget
FROM calls GROUP BY store_id
"""
