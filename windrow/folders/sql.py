"""DuckDB reference queries that define the expected output of the folder jobs."""

from __future__ import annotations

from windrow.sql_parts import (
    OFFICER_KEY,
    SECURITY_FIELDS,
    UNLOCK_FIELDS,
    UNLOCK_KEY,
    latest_per_key_sql,
    parse_date_sql,
)

_RAW_FILES = f"""(
    SELECT *, CASE WHEN length(stem) = 8 AND day_one NOTNULL THEN 'snapshot'
                   WHEN stem[9] = '_' AND day_one NOTNULL AND day_two NOTNULL THEN 'window'
                   ELSE 'undated' END AS kind
    FROM (
        SELECT *, split_part(path, '/', 2) AS dataset,
               split_part(path, '/', 3)[length(dataset) + 2:-5] AS stem,
               {parse_date_sql("stem[:8]")} AS day_one, {parse_date_sql("stem[10:]")} AS day_two,
               if(starts_with(content, chr(65279)), content[2:], content) AS body
        FROM folder_files
    )
    WHERE dataset IN ('stock_basic', 'stock_company', 'stk_managers', 'share_float')
      AND path = 'raw/' || dataset || '/' || dataset || '_' || stem || '.csv'
)"""

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"?)?[^,\n]*'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*\n?"
_LINE_END_PATTERN = r"\r?\n$"
_QUOTED_PATTERN = r'^"((?:[^"]|"")*)'
_FIRST_GROUP_REF = r"\1"

_RECORDS = f"""(
    WITH lines AS (
        SELECT * EXCLUDE (content, body),
               [regexp_extract_all(',' || line, ',({_FIELD_PATTERN})', 1)
                FOR line IN [regexp_replace(ended, '{_LINE_END_PATTERN}', '')
                             FOR ended IN regexp_extract_all(body, '{_RECORD_PATTERN}')]
                IF line <> ''] AS quoted,
               [[if(f[1] = '"', replace(regexp_replace(f, '{_QUOTED_PATTERN}"', '{_FIRST_GROUP_REF}'), '""', '"'), f)
                 FOR f IN fields] FOR fields IN quoted] AS records
        FROM {_RAW_FILES}
    )
    SELECT * EXCLUDE (quoted, records), records[1] AS header, records[record_no + 1] AS fields,
           record_no > 0 AND len(fields) <= len(header)
               AND NOT regexp_full_match(quoted[record_no + 1][-1], '{_QUOTED_PATTERN}') AS sound
    FROM (SELECT *, unnest(range(greatest(len(records), 1))) AS record_no FROM lines)
)"""


def _cast_columns_sql(columns: str) -> str:
    def cast_column(name: str) -> str:
        expr = f"fields[list_position(header, '{name}')]"
        if name in ("float_share", "float_ratio"):
            return f"nullif(try_cast({expr} AS DOUBLE), 'NaN')"
        if name.endswith("_date"):
            expr = f"regexp_replace({expr}, '[.]0$', '')"
        return f"nullif({expr}, '')"

    return ", ".join(f"{cast_column(name)} AS {name}" for name in columns.split(", "))


_OFFICER_RECORDS = f"""(
    SELECT file_id, folder_id, path, record_no, {_cast_columns_sql(f"{OFFICER_KEY}, gender, resume")}
    FROM {_RECORDS} WHERE dataset = 'stk_managers' AND sound
)"""


def _ranked_records_sql(dataset: str, key: str, fields: str) -> str:
    """Build a subquery of valid records; ``survives`` flags those kept by per-folder deduplication."""
    return f"""(
    SELECT *, NOT keyed OR row_number() OVER (
                  PARTITION BY folder_id, {key} ORDER BY path DESC, record_no DESC
              ) = 1 AS survives
    FROM (
        SELECT folder_id, path, record_no, sound, {_cast_columns_sql(fields)},
               bool_or(list_has_any(header, split('{key}', ', ')))
                   OVER (PARTITION BY folder_id) AS keyed
        FROM {_RECORDS} WHERE dataset = '{dataset}'
    )
    WHERE sound
)"""


RANKED_OFFICERS = _ranked_records_sql(
    "stk_managers", OFFICER_KEY, f"{OFFICER_KEY}, gender, resume"
)
_UNLOCK_RECORDS = _ranked_records_sql("share_float", UNLOCK_KEY, UNLOCK_FIELDS)

RAW_ZONE_INVENTORY_SQL = f"""
SELECT folder_id, path, dataset, kind, if(kind = 'undated', NULL, day_one) AS first_date,
       CASE kind WHEN 'window' THEN day_two WHEN 'snapshot' THEN day_one END AS last_date,
       row_number() OVER (PARTITION BY folder_id, dataset ORDER BY path) AS read_order,
       strlen(content) AS size_bytes
FROM {_RAW_FILES}
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH headers AS (
    SELECT folder_id, dataset,
           split_part(replace(body, chr(13) || chr(10), chr(10)), chr(10), 1) AS header,
           list_distinct([name FOR name IN split(header, ',') IF name <> '']) AS found,
           split(if(dataset = 'share_float', '{UNLOCK_FIELDS}', '{OFFICER_KEY}'), ', ') AS defaults,
           split(if(dataset = 'share_float', '{UNLOCK_KEY}', '{OFFICER_KEY}'), ', ') AS keys
    FROM {_RAW_FILES} WHERE dataset IN ('stk_managers', 'share_float')
)
SELECT folder_id, dataset, header, count(*) AS file_count,
       array_to_string(list_sort([n FOR n IN defaults IF n NOT IN found]), ',') AS missing_fields,
       array_to_string(list_sort([n FOR n IN found IF n NOT IN defaults]), ',') AS extra_fields,
       header <> '' AND NOT list_has_all(found, keys) AS key_incomplete
FROM headers GROUP BY ALL
"""

STATE_FILE_IMPORT_SQL = f"""
WITH states AS (
    SELECT folder_id, path[7:-6] AS dataset, try_cast(content AS JSON) AS state,
           state ->> 'last_end_date' AS mark,
           json_type(state) = 'OBJECT'
           AND coalesce(json_type(state, 'windows'), 'BIGINT') IN ('BIGINT', 'UBIGINT')
           AND coalesce(json_type(state, 'rows'), 'BIGINT') IN ('BIGINT', 'UBIGINT')
           AND coalesce(json_type(state, 'last_end_date'), 'NULL') IN ('NULL', 'VARCHAR')
           AND (coalesce(mark, '') = '' OR {parse_date_sql("mark")} NOTNULL) AS sound
    FROM folder_files WHERE path IN ('state/stk_managers.json', 'state/share_float.json')
), ends AS (
    SELECT folder_id, dataset, max(day_two) AS last_file_end
    FROM {_RAW_FILES} WHERE kind = 'window' GROUP BY ALL
)
SELECT folder_id, dataset, if(sound, if(mark <> '', 'ok', 'no_mark'), 'corrupt') AS status,
       if(sound, {parse_date_sql("mark")}, NULL) AS last_end_date,
       if(sound, coalesce(try_cast(state ->> 'windows' AS BIGINT), 0), NULL) AS window_count,
       if(sound, coalesce(try_cast(state ->> 'rows' AS BIGINT), 0), NULL) AS row_count,
       last_file_end, status = 'ok' AND coalesce(last_file_end < last_end_date, true) AS mark_ahead
FROM states LEFT JOIN ends USING (folder_id, dataset)
"""

RAW_CSV_SCAN_SQL = f"SELECT * EXCLUDE (folder_id, path) FROM {_OFFICER_RECORDS}"

FOLDER_CONSOLIDATE_SQL = f"""
SELECT folder_id, path, record_no, {UNLOCK_FIELDS} FROM {_UNLOCK_RECORDS} WHERE survives
"""

RAW_ZONE_COMPACTION_SQL = f"""
SELECT folder_id, date_trunc('month', {parse_date_sql("float_date")})::DATE AS month_start,
       count(*) AS rows_before, count(*) FILTER (survives) AS rows_after,
       count(DISTINCT path) AS files_before, count(DISTINCT path) FILTER (survives) AS files_needed
FROM {_UNLOCK_RECORDS} GROUP BY ALL
"""

FOLDER_TO_PARQUET_SQL = f"""
SELECT folder_id, dataset, day_one AS window_start, day_two AS window_end,
       count(*) FILTER (sound) AS rows_written,
       count(*) FILTER (record_no > 0 AND NOT sound) AS rows_rejected,
       sum(float_share) FILTER (sound) AS share_total
FROM (SELECT *, {_cast_columns_sql("float_share")} FROM {_RECORDS})
WHERE kind = 'window' AND dataset IN ('stk_managers', 'share_float')
GROUP BY ALL
"""

FOLDER_SNAPSHOT_IMPORT_SQL = f"""
SELECT * EXCLUDE (record_no) FROM (
    SELECT folder_id, day_one AS run_date, record_no, {_cast_columns_sql(SECURITY_FIELDS)}
    FROM {_RECORDS} WHERE dataset = 'stock_basic' AND kind = 'snapshot'
    QUALIFY sound AND day_one = max(day_one) OVER (PARTITION BY folder_id)
)
{latest_per_key_sql("folder_id, ts_code", "record_no DESC")}
"""

FOLDER_COVERAGE_GAPS_SQL = f"""
WITH states AS ({STATE_FILE_IMPORT_SQL}), days AS (
    SELECT DISTINCT folder_id, dataset, day_one + unnest(range(day_two - day_one + 1))::INT AS day
    FROM {_RAW_FILES} WHERE kind = 'window' AND dataset IN ('stk_managers', 'share_float')
), gaps AS (
    SELECT folder_id, dataset, day + 1 AS gap_start,
           lead(day) OVER (PARTITION BY folder_id, dataset ORDER BY day) - 1 AS gap_end
    FROM days
    UNION ALL
    SELECT folder_id, dataset, last_file_end + 1, last_end_date FROM states
)
SELECT folder_id, dataset, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days,
       coalesce(gap_start <= last_end_date, false) AS behind_mark
FROM gaps LEFT JOIN states USING (folder_id, dataset) WHERE gap_start <= gap_end
"""

FOLDER_STALE_WINNERS_SQL = f"""
WITH records AS (
    SELECT folder_id, path, record_no, modified_at, {_cast_columns_sql(UNLOCK_FIELDS)}
    FROM {_RECORDS}
    WHERE dataset = 'share_float' AND sound AND list_has_all(header, split('{UNLOCK_FIELDS}', ', '))
), keys AS (
    SELECT folder_id, {UNLOCK_KEY}, last(r ORDER BY path, record_no) AS kept,
           last(r ORDER BY modified_at, path, record_no) AS newest
    FROM records r GROUP BY folder_id, {UNLOCK_KEY}
)
SELECT folder_id, {UNLOCK_KEY}, kept.path AS kept_path, newest.path AS newest_path, concat_ws(
           ',',
           if(kept.float_share IS DISTINCT FROM newest.float_share, 'float_share', NULL),
           if(kept.float_ratio IS DISTINCT FROM newest.float_ratio, 'float_ratio', NULL)
       ) AS differing_fields
FROM keys WHERE differing_fields <> ''
"""

_WINDOW_PATH_TEMPLATE = "'raw/share_float/share_float_' || strftime({0}, '%Y%m%d_') || strftime({1}, '%Y%m%d.csv')"
_FEED_KEY_EXPRS = ", ".join(
    f"nullif({name}, '') AS {name}" for name in UNLOCK_KEY.split(", ")
)

FOLDER_RESUME_LOAD_SQL = f"""
WITH marks AS (
    SELECT folder_id, try_cast(content AS JSON) AS state,
           if(json_type(state, 'last_end_date') = 'VARCHAR', state ->> 'last_end_date', NULL)
               AS mark
    FROM folder_files WHERE path = 'state/share_float.json'
), starts AS (
    SELECT folder_id, greatest(DATE '2019-01-01', {parse_date_sql("mark")} + 1) AS start
    FROM (SELECT DISTINCT folder_id FROM folder_files) LEFT JOIN marks USING (folder_id)
), calendar AS (
    SELECT folder_id, start + n::INT AS day, start + (n // 7 * 7)::INT AS opening,
           {_WINDOW_PATH_TEMPLATE.format("opening", "least(opening + 6, DATE '2024-12-31')")} AS path
    FROM (SELECT *, unnest(range(DATE '2024-12-31' - start + 1)) AS n FROM starts)
), feed AS (
    SELECT folder_id, {parse_date_sql("float_date")} AS day, row_seq AS record_no, {_FEED_KEY_EXPRS},
           float_share, float_ratio
    FROM folder_feed
), new_days AS (
    FROM (
        SELECT folder_id, day, if(sum(n) OVER (PARTITION BY folder_id, opening) >= 5500,
                                  {_WINDOW_PATH_TEMPLATE.format("day", "day")}, path) AS path
        FROM calendar ANTI JOIN folder_files USING (folder_id, path)
        LEFT JOIN (SELECT folder_id, day, count(*) AS n FROM feed GROUP BY ALL)
            USING (folder_id, day)
    ) ANTI JOIN folder_files USING (folder_id, path)
), records AS (
    SELECT folder_id, path, 'old' AS origin, record_no, {UNLOCK_FIELDS},
           keyed OR folder_id IN (SELECT folder_id FROM new_days) AS merges
    FROM {_UNLOCK_RECORDS}
    UNION ALL
    SELECT folder_id, path, 'new', record_no, {UNLOCK_FIELDS}, true
    FROM feed JOIN new_days USING (folder_id, day)
)
SELECT folder_id, path, origin, {UNLOCK_FIELDS} FROM records
{latest_per_key_sql(f"folder_id, {UNLOCK_KEY}", "path DESC, record_no DESC")} OR NOT merges
"""
