"""Shared SQL fragments for the DuckDB reference queries in each package's ``sql`` module.

A reference query defines a job's expected output as simply as possible, ignoring scalability. The
tests compare every job with its query, so keys and limits are deliberately duplicated here.
"""

from __future__ import annotations

OFFICER_KEY = "ts_code, ann_date, name, title, begin_date, end_date"
UNLOCK_KEY = "ts_code, float_date, holder_name, share_type, ann_date"
UNLOCK_FIELDS = (
    "ts_code, ann_date, float_date, holder_name, share_type, float_share, float_ratio"
)
SECURITY_FIELDS = "ts_code, symbol, name, area, industry, market, exchange, list_status, list_date, is_hs"
COMPANY_FIELDS = (
    "ts_code, exchange, chairman, manager, secretary, reg_capital, setup_date, province, city, "
    "website, employees, introduction, main_business, business_scope"
)
EXCHANGE_RANK = "list_position(['SSE', 'SZSE', 'BSE'], exchange)"


def parse_date_sql(expr: str) -> str:
    """Return SQL that parses a ``YYYYMMDD`` string to a date, or null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '0001' "
        f"THEN try_strptime({expr}, '%Y%m%d')::DATE END"
    )


def market_date_sql(timestamp_expr: str) -> str:
    """Return SQL for the market date of a UTC timestamp. The zone has been UTC+8 since 1992."""
    return f"({timestamp_expr} + INTERVAL 8 HOUR)::DATE"


def positive_sum_sql(expr: str) -> str:
    """Return SQL that sums the finite, positive values."""
    return f"coalesce(sum({expr}) FILTER (isfinite({expr}) AND {expr} > 0), 0)"


def latest_per_key_sql(key: str, order_by: str = "row_seq DESC") -> str:
    """Return a ``QUALIFY`` clause that deduplicates to one row per key."""
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def windows(grain: str, start: str = "2019-01-01", end: str = "2024-12-31") -> str:
    """Return a subquery that splits a date range into consecutive windows of the given grain."""
    group_expr = {"day": "n", "week": "n // 7", "month": "date_trunc('month', d)"}[
        grain
    ]
    return f"""(
    SELECT min(d) AS window_start, max(d) AS window_end
    FROM (SELECT n, DATE '{start}' + n::INT AS d FROM range(DATE '{end}' - DATE '{start}' + 1) t(n))
    GROUP BY {group_expr}
)"""


def window_counts_sql(windows_sql: str, rows_sql: str) -> str:
    """Return a subquery with each window's ``row_count`` and ``overflow`` flag."""
    return f"""(
    SELECT window_start, window_end, count(day) AS row_count,
           row_count >= 5500 AND window_start < window_end AS overflow
    FROM {windows_sql} LEFT JOIN {rows_sql} ON day BETWEEN window_start AND window_end
    GROUP BY window_start, window_end
)"""


def split(windows_sql: str, rows_sql: str) -> str:
    """Return a subquery that replaces overflowing windows with single-day windows."""
    return f"""(
    SELECT if(overflow, w.window_start + n::INT, w.window_start) AS window_start,
           if(overflow, w.window_start + n::INT, w.window_end) AS window_end,
           if(overflow, w.window_start, NULL) AS parent_start
    FROM (
        SELECT *, unnest(range(if(overflow, window_end - window_start + 1, 1))) AS n
        FROM {window_counts_sql(windows_sql, rows_sql)}
    ) w
)"""


def stored_rows_sql(rows_sql: str, key: str, windows_sql: str) -> str:
    """Return a subquery that assigns rows to windows and keeps the latest per window and key."""
    return f"""(
    SELECT window_start, window_end, r.*
    FROM {rows_sql} r JOIN {windows_sql} ON day BETWEEN window_start AND window_end
    {latest_per_key_sql(f"window_start, window_end, {key}")}
)"""


DATED_OFFICERS = f"(SELECT *, {parse_date_sql('ann_date')} AS day FROM stk_managers WHERE day NOTNULL)"
DATED_UNLOCKS = f"(SELECT *, {parse_date_sql('float_date')} AS day FROM share_float WHERE day NOTNULL)"
DATED_EVENTS = f"""(
    SELECT 'stk_managers' AS dataset, day, published_at FROM {DATED_OFFICERS}
    UNION ALL
    SELECT 'share_float', day, published_at FROM {DATED_UNLOCKS}
)"""
LATEST_UNLOCKS = f"(FROM {DATED_UNLOCKS} {latest_per_key_sql(UNLOCK_KEY)})"
LAST_KNOWN_SECURITIES = f"(FROM stock_basic {latest_per_key_sql('ts_code', 'pulled_at DESC, row_seq DESC')})"

COMMITTED_ENTRIES = """(
    FROM load_manifest e
    WHERE status IN ('loaded', 'split') AND NOT EXISTS (
        FROM load_manifest f
        WHERE f.status = 'failed' AND f.window_end <= e.window_end
          AND (f.store_id, f.dataset, f.run_seq) = (e.store_id, e.dataset, e.run_seq)
    )
)"""
COVERED_DAYS = """(
    SELECT store_id, dataset, window_start + n::INT AS day, max(run_seq) AS run_seq
    FROM (
        SELECT *, unnest(range(window_end - window_start + 1)) AS n
        FROM load_manifest WHERE status = 'loaded'
    )
    GROUP BY ALL
)"""
