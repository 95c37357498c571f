"""Reference SQL (DuckDB dialect) for the fleet audits, used by tests."""

from .parsing_sql import PARSED_VIEW_SQL as _P

DUPLICATE_DELIVERIES_SQL = """
WITH k AS (SELECT file_id, line_no, count(*) AS n FROM access_lines GROUP BY 1, 2)
SELECT file_id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_lines, (sum(n) - count(*))::BIGINT AS extra_copies
FROM k GROUP BY file_id HAVING sum(n) > count(*)
"""

LOG_FILE_AUDIT_SQL = """
WITH l AS (SELECT file_id, count(DISTINCT line_no)::BIGINT AS lines FROM access_lines GROUP BY file_id)
SELECT f.file_id, 'empty_file' AS kind, f.host, f.path, 0::BIGINT AS lines
FROM log_files f WHERE f.file_id NOT IN (SELECT file_id FROM l)
UNION ALL
SELECT l.file_id, 'unknown_file', NULL, NULL, l.lines FROM l WHERE l.file_id NOT IN (SELECT file_id FROM log_files)
"""

LATE_ARRIVALS_SQL = _P + """
, d AS (
  SELECT v.file_id, v.line_no, v.ts, epoch(a.ingest_ts) - epoch(v.ts) AS delay
  FROM valid v JOIN (SELECT DISTINCT file_id, line_no, ingest_ts FROM access_lines) a USING (file_id, line_no)
  WHERE a.ingest_ts IS NOT NULL
)
SELECT f.host, d.ts::DATE AS day, count(*)::BIGINT AS late_lines, max(d.delay)::BIGINT AS max_delay_s
FROM d LEFT JOIN log_files f USING (file_id)
WHERE d.delay > 3600 GROUP BY 1, 2
"""

OFFSET_CHANGES_BY_HOST_SQL = _P + """
SELECT f.host, v.tz_offset_min, min(v.ts) AS first_ts, max(v.ts) AS last_ts, count(*)::BIGINT AS hits
FROM valid v LEFT JOIN log_files f USING (file_id) GROUP BY 1, 2
"""

REQUESTS_PER_HOST_DAY_SQL = _P + """
SELECT f.host,
  CASE WHEN p.error IS NULL THEN p.ts::DATE ELSE (f.opened_at AT TIME ZONE 'UTC')::DATE END AS day,
  count(*) FILTER (WHERE p.error IS NULL)::BIGINT AS requests,
  count(p.error)::BIGINT AS parse_errors,
  coalesce(sum(p.resp_bytes) FILTER (WHERE p.error IS NULL), 0)::BIGINT AS bytes,
  count(DISTINCT p.ip)::BIGINT AS unique_ips
FROM p2 p LEFT JOIN log_files f USING (file_id) GROUP BY 1, 2
"""

HOST_HOURLY_TRAFFIC_SQL = _P + """
SELECT f.host, date_trunc('hour', v.ts) AS hour, count(*)::BIGINT AS requests,
  count(*) FILTER (WHERE v.status >= 500)::BIGINT AS errors
FROM valid v LEFT JOIN log_files f USING (file_id) GROUP BY 1, 2
"""
