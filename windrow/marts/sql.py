"""DuckDB SQL equivalents of the data mart jobs."""

from __future__ import annotations

from windrow.sql_parts import (
    COMPANY_FIELDS,
    DATED_OFFICERS,
    EXCHANGE_RANK,
    LAST_KNOWN_SECURITIES,
    LATEST_UNLOCKS,
    OFFICER_KEY,
    UNLOCK_KEY,
    latest_per_key_sql,
    market_date_sql,
    positive_sum_sql,
    parse_date_sql,
)

_SECURITY_SNAPSHOTS = f"(FROM stock_basic WHERE ts_code NOTNULL {latest_per_key_sql('pulled_at, ts_code')})"
_COMPANY_SNAPSHOTS = f"""(
    FROM stock_company WHERE ts_code NOTNULL AND {EXCHANGE_RANK} > 0
    {latest_per_key_sql("pulled_at, ts_code", f"{EXCHANGE_RANK} DESC, row_seq DESC")}
)"""


def _pull_sequence_sql(table: str) -> str:
    return f"""(
    SELECT pulled_at, row_number() OVER in_time AS pull_no,
           lead(pulled_at) OVER in_time AS next_pull
    FROM (SELECT DISTINCT pulled_at FROM {table}) WINDOW in_time AS (ORDER BY pulled_at)
)"""


def _terms_sql(condition: str = "true") -> str:
    return f"""(
    SELECT ts_code, name, title, {parse_date_sql("begin_date")} AS first_day,
           {parse_date_sql("end_date")} AS last_day
    FROM {DATED_OFFICERS} WHERE ts_code NOTNULL AND name <> '' AND first_day NOTNULL AND {condition}
    {latest_per_key_sql("ts_code, name, title, begin_date", "day DESC, row_seq DESC")}
)"""


_CHANGED_FIELD_EXPRS = ", ".join(
    f"if(a.{column} IS DISTINCT FROM b.{column}, '{column}', NULL)"
    for column in COMPANY_FIELDS.split(", ")[1:]
)

COMPANY_SNAPSHOT_DIFF_SQL = f"""
WITH numbered AS (FROM {_COMPANY_SNAPSHOTS} JOIN {_pull_sequence_sql("stock_company")} USING (pulled_at))
SELECT coalesce(b.pulled_at, a.next_pull) AS pulled_at, coalesce(a.ts_code, b.ts_code) AS ts_code,
       CASE WHEN a.ts_code ISNULL THEN 'added' WHEN b.ts_code ISNULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       if(change_type = 'changed', concat_ws(',', {_CHANGED_FIELD_EXPRS}), NULL) AS changed_fields
FROM (FROM numbered WHERE next_pull NOTNULL) a
FULL JOIN (FROM numbered WHERE pull_no > 1) b ON a.ts_code = b.ts_code AND a.next_pull = b.pulled_at
WHERE changed_fields IS DISTINCT FROM ''
"""

SECURITIES_HISTORY_SQL = f"""
SELECT ts_code, min(pulled_at) AS valid_from, last(next_pull ORDER BY pulled_at) AS valid_to,
       name, industry, list_status, is_hs
FROM (
    SELECT *, pull_no - row_number() OVER (
                  PARTITION BY ts_code, name, industry, list_status, is_hs ORDER BY pull_no
              ) AS run
    FROM {_SECURITY_SNAPSHOTS} JOIN {_pull_sequence_sql("stock_basic")} USING (pulled_at)
)
GROUP BY ts_code, name, industry, list_status, is_hs, run
"""

SECURITY_MASTER_SQL = f"""
WITH basic AS (
    FROM {_SECURITY_SNAPSHOTS} WHERE pulled_at = (SELECT max(pulled_at) FROM stock_basic)
), company AS (
    FROM {_COMPANY_SNAPSHOTS} WHERE pulled_at = (SELECT max(pulled_at) FROM stock_company)
), officers AS (
    SELECT ts_code, count(DISTINCT ({OFFICER_KEY})) AS events FROM stk_managers GROUP BY ts_code
), unlocks AS (
    SELECT ts_code, count(DISTINCT ({UNLOCK_KEY})) AS events FROM share_float GROUP BY ts_code
)
SELECT ts_code, CASE WHEN company.row_seq ISNULL THEN 'basic_only'
                     WHEN basic.row_seq ISNULL THEN 'company_only' ELSE 'both' END AS presence,
       name, industry, list_status, {parse_date_sql("list_date")} AS list_date,
       chairman, province, reg_capital, employees,
       coalesce(officers.events, 0) AS officer_events, coalesce(unlocks.events, 0) AS unlock_events
FROM basic FULL JOIN company USING (ts_code)
LEFT JOIN officers USING (ts_code) LEFT JOIN unlocks USING (ts_code)
"""

UNLOCKS_POINT_IN_TIME_SQL = f"""
SELECT u.row_seq, u.ts_code, day AS float_date, snapshot_date, name, industry, list_status
FROM {LATEST_UNLOCKS} u
LEFT JOIN (SELECT *, {market_date_sql("pulled_at")} AS snapshot_date FROM stock_basic) s
ON s.ts_code = u.ts_code AND snapshot_date <= day
{latest_per_key_sql("u.row_seq", "pulled_at DESC, s.row_seq DESC")}
"""

UNLOCK_CALENDAR_SQL = f"""
SELECT CASE grouping(month_start, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'month'
            ELSE 'total' END AS level,
       month_start, industry, count(*) AS unlock_count, count(DISTINCT ts_code) AS security_count,
       {positive_sum_sql("float_share")} AS shares
FROM (
    SELECT ts_code, float_share, date_trunc('month', day)::DATE AS month_start,
           nullif(industry, '') AS industry
    FROM {LATEST_UNLOCKS} LEFT JOIN {LAST_KNOWN_SECURITIES} USING (ts_code)
)
GROUP BY ROLLUP (month_start, industry) HAVING count(*) > 0
"""

UNLOCK_PRESSURE_SQL = f"""
WITH days AS (
    SELECT ts_code, day, count(*) AS unlocks, {positive_sum_sql("float_share")} AS shares,
           {positive_sum_sql("float_ratio")} AS ratio
    FROM {LATEST_UNLOCKS} GROUP BY ALL
)
SELECT d.ts_code, d.day AS float_date, d.unlocks AS unlock_count, d.shares AS day_shares,
       sum(later.shares) AS shares_30d, sum(later.ratio) AS ratio_30d
FROM days d JOIN days later ON later.ts_code = d.ts_code AND later.day - d.day BETWEEN 0 AND 29
GROUP BY ALL
"""

TOP_HOLDERS_SQL = f"""
WITH holders AS (
    SELECT ts_code, holder_name, sum(float_share) AS shares, count(*) AS unlock_count
    FROM (FROM share_float {latest_per_key_sql(UNLOCK_KEY)})
    WHERE ts_code NOTNULL AND holder_name <> '' AND isfinite(float_share) AND float_share > 0
    GROUP BY ALL
)
SELECT ts_code,
       (row_number() OVER (PARTITION BY ts_code ORDER BY shares DESC, holder_name))::INT
           AS holder_rank,
       holder_name, shares, unlock_count,
       shares / sum(shares) OVER (PARTITION BY ts_code) AS fraction
FROM holders QUALIFY holder_rank <= 10
"""

OFFICER_ROSTER_SQL = f"""
SELECT ts_code, name, title, first_day AS begin_date, last_day AS end_date
FROM {_terms_sql("greatest(day, first_day) <= DATE '2024-12-31'")}
WHERE last_day ISNULL OR last_day >= DATE '2024-12-31'
{latest_per_key_sql("ts_code, name, title", "first_day DESC")}
"""

OFFICER_TENURES_SQL = f"""
WITH terms AS (
    FROM {_terms_sql()} WHERE last_day ISNULL OR last_day >= first_day
), starts AS (
    SELECT DISTINCT ts_code, name, first_day AS tenure_start FROM terms t
    WHERE NOT EXISTS (
        FROM terms e
        WHERE e.ts_code = t.ts_code AND e.name = t.name AND e.first_day < t.first_day
          AND (e.last_day ISNULL OR e.last_day + 1 >= t.first_day)
    )
)
SELECT t.ts_code, t.name, tenure_start,
       if(count(last_day) = count(*), max(last_day), NULL) AS tenure_end,
       count(*) AS term_count, count(DISTINCT title) AS title_count
FROM terms t ASOF JOIN starts s
ON s.ts_code = t.ts_code AND s.name = t.name AND t.first_day >= s.tenure_start
GROUP BY ALL
"""

TERM_ENDS_NEAR_UNLOCKS_SQL = f"""
WITH ends AS (
    SELECT DISTINCT ts_code, name, {parse_date_sql("end_date")} AS end_date
    FROM stk_managers WHERE name <> ''
)
SELECT ts_code, name, end_date, count(*) AS unlock_count, {positive_sum_sql("float_share")} AS shares,
       min(struct_pack(distance := abs(day - end_date), day := day)).day AS nearest_float_date
FROM ends JOIN {LATEST_UNLOCKS} USING (ts_code) WHERE abs(day - end_date) <= 90 GROUP BY 1, 2, 3
"""

INSIDER_UNLOCKS_SQL = f"""
SELECT row_seq, u.ts_code, holder_name, day AS float_date, float_share,
       bool_or(day BETWEEN first_day AND coalesce(last_day, day)) AS in_office
FROM {LATEST_UNLOCKS} u JOIN {_terms_sql()} t ON t.ts_code = u.ts_code AND name = holder_name
GROUP BY ALL
"""
