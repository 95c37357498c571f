"""Reference SQL (DuckDB dialect) for the ingest and export jobs, used by tests."""

from .parsing_sql import PARSED_VIEW_SQL as _P

INGEST_ACCESS_LOGS_SQL = _P + """
SELECT v.file_id, v.line_no, f.host, v.ts::DATE AS log_date, v.ip, v."user", v.ts, v.local_ts, v.tz_offset_min,
  v.method, v.uri, v.protocol, v.status, v.resp_bytes, v.referrer, v.user_agent
FROM valid v LEFT JOIN log_files f USING (file_id)
"""

DISTINCT_LINES_SQL = """
SELECT DISTINCT file_id, line_no, value, ingest_ts FROM access_lines
"""

# The line of a request whose columns are spelled as the unquoted parse gives them.
_LINE = """
  ip || ' - ' || "user" || ' [' || strftime(local_ts, '%d/%b/%Y:%H:%M:%S') || ' '
  || CASE WHEN tz_offset_min < 0 THEN '-' ELSE '+' END
  || lpad((abs(tz_offset_min) // 60)::VARCHAR, 2, '0') || lpad((abs(tz_offset_min) % 60)::VARCHAR, 2, '0')
  || '] "' || method_bare || ' ' || uri || ' ' || protocol_bare || '" ' || status::VARCHAR || ' '
  || resp_bytes::VARCHAR || ' "' || referrer_bare || '" "' || agent_full || '"'
"""

EXPORT_LOG_LINES_SQL = _P + f"SELECT file_id, line_no, {_LINE} AS line FROM valid"

ANONYMIZE_ACCESS_LOGS_SQL = _P + f"""
, g AS (
  SELECT *, string_split(split_part(ip, '::', 1), ':') AS l, string_split(split_part(ip, '::', 2), ':') AS r FROM valid
), h AS (
  SELECT *, (CASE WHEN ip NOT LIKE '%::%' THEN l ELSE list_concat(list_filter(l, lambda x: x <> ''),
    list_transform(range(8 - len(list_filter(l, lambda x: x <> '')) - len(list_filter(r, lambda x: x <> ''))), lambda x: '0'),
    list_filter(r, lambda x: x <> '')) END)[1:3] AS first FROM g
), m AS (
  SELECT * REPLACE (
    CASE WHEN ip NOT LIKE '%:%' THEN regexp_replace(ip, '[0-9]+$', '0')
      ELSE regexp_replace(array_to_string(first, ':'), '(^|:)0(:0)*$', '') || '::' END AS ip,
    '-' AS "user", coalesce(nullif(regexp_extract(uri, '^([^?#]*)', 1), ''), '/') AS uri,
    regexp_extract(referrer_bare, '^([^?#]*)', 1) AS referrer_bare)
  FROM h
)
SELECT file_id, line_no, {_LINE} AS line FROM m
"""
