"""Reference SQL (DuckDB dialect) for the counting and report jobs, used by tests.

Each constant is a full query over the ``access_lines`` (and where needed
``log_files``) views, built on the reference parse of :mod:`parsing_sql`.
"""

from .parsing_sql import PARSED_VIEW_SQL as _P

TOTAL_REQUESTS_SQL = _P + "SELECT count(*)::BIGINT AS requests FROM valid"

PARSE_ERROR_COUNT_SQL = _P + """
SELECT count(error)::BIGINT AS parse_errors, count(*)::BIGINT AS lines FROM p2
"""

HITS_BY_IP_SQL = _P + "SELECT ip, count(*)::BIGINT AS hits FROM valid GROUP BY ip"

HITS_BY_STATUS_SQL = _P + "SELECT status, count(*)::BIGINT AS hits FROM valid GROUP BY status"

HITS_BY_SECOND_SQL = _P + """
SELECT local_ts AS bucket, tz_offset_min, count(*)::BIGINT AS hits FROM valid GROUP BY 1, 2
"""

HITS_BY_HOUR_SQL = _P + """
SELECT date_trunc('hour', local_ts) AS bucket, tz_offset_min, count(*)::BIGINT AS hits FROM valid GROUP BY 1, 2
"""

HITS_BY_DAY_SQL = _P + """
SELECT date_trunc('day', local_ts) AS bucket, tz_offset_min, count(*)::BIGINT AS hits FROM valid GROUP BY 1, 2
"""

UNIQUE_IPS_SQL = _P + "SELECT count(DISTINCT ip)::BIGINT AS unique_ips FROM valid"

UNIQUE_USER_AGENTS_SQL = _P + "SELECT count(DISTINCT user_agent)::BIGINT AS unique_user_agents FROM valid"

UNIQUE_USER_AGENTS_UNQUOTED_SQL = _P + "SELECT count(DISTINCT agent_full)::BIGINT AS unique_user_agents FROM valid"

DISTINCT_USER_AGENTS_SQL = _P + "SELECT user_agent, count(*)::BIGINT AS hits FROM valid GROUP BY user_agent"


def _rfc3339(local: str, off: str) -> str:
    return (
        f"strftime({local}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN {off} = 0 THEN 'Z' ELSE "
        f"(CASE WHEN {off} < 0 THEN '-' ELSE '+' END) || lpad((abs({off}) // 60)::VARCHAR, 2, '0') || ':' || "
        f"lpad((abs({off}) % 60)::VARCHAR, 2, '0') END"
    )


TIME_RANGE_SQL = _P + f"""
, ends AS (
  SELECT min(ts) AS s, max(ts) AS e FROM valid
), s_off AS (
  SELECT min(tz_offset_min) AS o FROM valid, ends WHERE ts = ends.s
), e_off AS (
  SELECT min(tz_offset_min) AS o FROM valid, ends WHERE ts = ends.e
)
SELECT ends.s AS start_ts, ends.e AS end_ts,
       {_rfc3339("ends.s + to_minutes(s_off.o)", "s_off.o")} AS start,
       {_rfc3339("ends.e + to_minutes(e_off.o)", "e_off.o")} AS "end"
FROM ends, s_off, e_off
"""


def _ranked(inner: str, order: str, cols: str, n: int) -> str:
    return _P + f"""
, t AS ({inner})
SELECT (row_number() OVER (ORDER BY {order}))::INT AS rank, {cols}
FROM t ORDER BY {order} LIMIT {n}
"""


TOP_IPS_SQL = _ranked("SELECT ip, count(*)::BIGINT AS hits FROM valid GROUP BY ip", "hits DESC, ip", "ip, hits", 10)
BOTTOM_IPS_SQL = _ranked("SELECT ip, count(*)::BIGINT AS hits FROM valid GROUP BY ip", "hits, ip", "ip, hits", 10)
TOP_STATUS_CODES_SQL = _ranked(
    "SELECT status, count(*)::BIGINT AS hits FROM valid GROUP BY status", "hits DESC, status", "status, hits", 10
)
BOTTOM_STATUS_CODES_SQL = _ranked(
    "SELECT status, count(*)::BIGINT AS hits FROM valid GROUP BY status", "hits, status", "status, hits", 10
)


def _top_dates(trunc: str) -> str:
    return _ranked(
        f"SELECT {trunc} AS bucket, tz_offset_min, count(*)::BIGINT AS hits FROM valid GROUP BY 1, 2",
        "hits DESC, bucket, tz_offset_min",
        "bucket, tz_offset_min, hits",
        10,
    )


TOP_DATES_SQL = _top_dates("local_ts")
TOP_DATES_HOUR_SQL = _top_dates("date_trunc('hour', local_ts)")
TOP_DATES_DAY_SQL = _top_dates("date_trunc('day', local_ts)")

TOP_IPS_BY_BYTES_SQL = _ranked(
    "SELECT ip, sum(resp_bytes)::BIGINT AS bytes, count(*)::BIGINT AS hits FROM valid GROUP BY ip",
    "bytes DESC, ip",
    "ip, bytes, hits",
    10,
)

TOP_URIS_SQL = _ranked(
    "SELECT uri, count(*)::BIGINT AS hits, count(*) FILTER (WHERE status >= 400)::BIGINT AS failed_hits "
    "FROM valid GROUP BY uri",
    "hits DESC, uri",
    "uri, hits, failed_hits",
    20,
)

TOP_REFERRERS_SQL = _ranked(
    "SELECT referrer_bare AS referrer, count(*)::BIGINT AS hits FROM valid GROUP BY 1",
    "hits DESC, referrer",
    "referrer, hits",
    10,
)

TOP_USER_AGENTS_SQL = _ranked(
    "SELECT agent_full AS user_agent, count(*)::BIGINT AS hits, count(DISTINCT ip)::BIGINT AS ips "
    "FROM valid GROUP BY 1",
    "hits DESC, user_agent",
    "user_agent, hits, ips",
    10,
)

TOP_IPS_PER_DAY_SQL = _P + """
, d AS (SELECT ts::DATE AS day, ip, count(*)::BIGINT AS hits FROM valid GROUP BY 1, 2),
r AS (SELECT day, (row_number() OVER (PARTITION BY day ORDER BY hits DESC, ip))::INT AS rank, ip, hits FROM d)
SELECT day, rank, ip, hits FROM r WHERE rank <= 3
"""

STATUS_CLASS_BY_HOUR_SQL = _P + """
SELECT date_trunc('hour', ts) AS hour, count(*)::BIGINT AS hits,
  count(*) FILTER (WHERE status BETWEEN 200 AND 299)::BIGINT AS s2xx,
  count(*) FILTER (WHERE status BETWEEN 300 AND 399)::BIGINT AS s3xx,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS s4xx,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS s5xx,
  count(*) FILTER (WHERE status < 200 OR status > 599)::BIGINT AS other,
  (count(*) FILTER (WHERE status BETWEEN 400 AND 599))::DOUBLE / count(*) AS error_share
FROM valid GROUP BY 1
"""

BYTES_BY_STATUS_SQL = _P + """
SELECT status, count(*)::BIGINT AS hits, sum(resp_bytes)::BIGINT AS total_bytes,
  min(resp_bytes)::BIGINT AS min_bytes, max(resp_bytes)::BIGINT AS max_bytes,
  sum(resp_bytes)::DOUBLE / count(*) AS avg_bytes
FROM valid GROUP BY status
"""

NEW_IPS_PER_DAY_SQL = _P + """
, d AS (SELECT DISTINCT ip, ts::DATE AS day FROM valid),
f AS (SELECT ip, min(day) AS day FROM d GROUP BY ip)
SELECT a.day, a.active_ips, coalesce(n.new_ips, 0)::BIGINT AS new_ips
FROM (SELECT day, count(*)::BIGINT AS active_ips FROM d GROUP BY day) a
LEFT JOIN (SELECT day, count(*)::BIGINT AS new_ips FROM f GROUP BY day) n USING (day)
"""

BUCKET_TIME_HOUR_SQL = _P + """
SELECT file_id, line_no, date_trunc('hour', local_ts) AS bucket, tz_offset_min FROM valid
"""

DEDUPE_LINES_SQL = """
SELECT file_id, line_no, any_value(value) AS value, any_value(ingest_ts) AS ingest_ts, count(*)::BIGINT AS copies
FROM access_lines GROUP BY file_id, line_no
"""

INPUT_SIZE_SQL = """
WITH l AS (SELECT DISTINCT file_id, line_no, value FROM access_lines)
SELECT coalesce(sum(octet_length(encode(value)) + 1), 0)::BIGINT AS bytes,
       round(coalesce(sum(octet_length(encode(value)) + 1), 0) / 1048576.0, 2)::DOUBLE AS mib
FROM l
"""

REJECTION_SUMMARY_SQL = _P + """
, h AS (SELECT p2.file_id, p2.error, f.host FROM p2 LEFT JOIN log_files f USING (file_id)),
t AS (SELECT host, count(*) AS n FROM h GROUP BY host)
SELECT h.host, h.error, count(*)::BIGINT AS lines, count(*)::DOUBLE / any_value(t.n) AS share
FROM h JOIN t ON h.host IS NOT DISTINCT FROM t.host
WHERE h.error IS NOT NULL GROUP BY h.host, h.error
"""

NORMALIZE_IPS_SQL = _P + """
SELECT ip_raw AS raw, any_value(ip) AS ip, count(*)::BIGINT AS lines
FROM ipc WHERE ip_raw IS NOT NULL GROUP BY ip_raw
"""

PARSE_LOG_TIMES_SQL = _P + """
SELECT file_id, line_no, draw AS raw,
       local_ts - to_minutes(off_min) AS ts, local_ts,
       CASE WHEN local_ts IS NOT NULL THEN off_min::INT END AS tz_offset_min
FROM timed
"""

REPORT_PER_FILE_SQL = _P + f"""
, c AS (
  SELECT file_id, count(*)::BIGINT AS lines, count(*) FILTER (WHERE error IS NULL)::BIGINT AS requests,
    count(error)::BIGINT AS parse_errors, count(DISTINCT ip)::BIGINT AS unique_ips,
    count(DISTINCT user_agent)::BIGINT AS unique_user_agents,
    min(ts) AS s, max(ts) AS e
  FROM p2 GROUP BY file_id
), so AS (
  SELECT v.file_id, min(v.tz_offset_min) AS o FROM valid v JOIN c ON v.file_id = c.file_id AND v.ts = c.s GROUP BY 1
), eo AS (
  SELECT v.file_id, min(v.tz_offset_min) AS o FROM valid v JOIN c ON v.file_id = c.file_id AND v.ts = c.e GROUP BY 1
), ti AS (
  SELECT file_id, ip, hits FROM (
    SELECT file_id, ip, count(*) AS hits,
           row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, ip) AS r
    FROM valid GROUP BY file_id, ip) WHERE r = 1
)
SELECT f.file_id, f.host, f.path, coalesce(c.lines, 0)::BIGINT AS lines, coalesce(c.requests, 0)::BIGINT AS requests,
  coalesce(c.parse_errors, 0)::BIGINT AS parse_errors, coalesce(c.unique_ips, 0)::BIGINT AS unique_ips,
  coalesce(c.unique_user_agents, 0)::BIGINT AS unique_user_agents,
  CASE WHEN c.s IS NOT NULL THEN {_rfc3339("c.s + to_minutes(so.o)", "so.o")} END AS start,
  CASE WHEN c.e IS NOT NULL THEN {_rfc3339("c.e + to_minutes(eo.o)", "eo.o")} END AS "end",
  ti.ip AS top_ip, ti.hits::BIGINT AS top_ip_hits
FROM log_files f LEFT JOIN c USING (file_id) LEFT JOIN so USING (file_id) LEFT JOIN eo USING (file_id)
LEFT JOIN ti USING (file_id)
"""


def _report_sql(desc: bool, trunc: str) -> str:
    o = "DESC" if desc else "ASC"
    return _P + f"""
, ipl AS (SELECT ip AS key, count(*)::BIGINT AS hits FROM valid GROUP BY ip
          ORDER BY hits {o}, key LIMIT 10),
cdl AS (SELECT status AS key, count(*)::BIGINT AS hits FROM valid GROUP BY status
        ORDER BY hits {o}, key LIMIT 10),
dtl AS (SELECT {trunc} AS b, tz_offset_min AS o, count(*)::BIGINT AS hits FROM valid GROUP BY 1, 2
        ORDER BY hits {o}, b, o LIMIT 10),
sc AS (SELECT status AS key, count(*)::BIGINT AS hits FROM valid GROUP BY status),
ends AS (SELECT min(ts) AS s, max(ts) AS e FROM valid),
so AS (SELECT min(tz_offset_min) AS o FROM valid, ends WHERE ts = ends.s),
eo AS (SELECT min(tz_offset_min) AS o FROM valid, ends WHERE ts = ends.e)
SELECT
  coalesce((SELECT list(struct_pack(hits := hits, key := key) ORDER BY hits {o}, key) FROM ipl), []) AS ips,
  coalesce((SELECT list(struct_pack(hits := hits, key := key) ORDER BY hits {o}, key) FROM cdl), []) AS codes,
  coalesce((SELECT list(struct_pack(hits := hits, key := {_rfc3339("b", "o")}) ORDER BY hits {o}, b, o) FROM dtl), []) AS dates,
  (SELECT count(*)::BIGINT FROM valid) AS totalRequests,
  (SELECT count(DISTINCT ip)::BIGINT FROM valid) AS uniqueIps,
  (SELECT count(DISTINCT user_agent)::BIGINT FROM valid) AS uniqueUserAgents,
  coalesce((SELECT list(struct_pack(hits := hits, key := key) ORDER BY hits DESC, key) FROM sc), []) AS statusCodes,
  NULL::MAP(VARCHAR, BOOLEAN) AS userAgents,
  struct_pack(
    start := (SELECT CASE WHEN ends.s IS NOT NULL THEN {_rfc3339("ends.s + to_minutes(so.o)", "so.o")} END FROM ends, so),
    "end" := (SELECT CASE WHEN ends.e IS NOT NULL THEN {_rfc3339("ends.e + to_minutes(eo.o)", "eo.o")} END FROM ends, eo)
  ) AS timeRange,
  struct_pack(
    fileSize := (SELECT coalesce(sum(octet_length(encode(line)) + 1), 0)::BIGINT FROM p2),
    parseErrors := (SELECT count(error)::BIGINT FROM p2)
  ) AS processingStats
"""


ANALYZE_REPORT_SQL = _report_sql(True, "local_ts")
ANALYZE_REPORT_HOURLY_ASC_SQL = _report_sql(False, "date_trunc('hour', local_ts)")


DAILY_REPORTS_SQL = _P + f"""
, v AS (SELECT *, ts::DATE AS day FROM valid),
c AS (SELECT day, count(*)::BIGINT AS n, count(DISTINCT ip)::BIGINT AS u, count(DISTINCT user_agent)::BIGINT AS a,
             min(ts) AS s, max(ts) AS e FROM v GROUP BY day),
so AS (SELECT v.day, min(v.tz_offset_min) AS o FROM v JOIN c ON v.day = c.day AND v.ts = c.s GROUP BY 1),
eo AS (SELECT v.day, min(v.tz_offset_min) AS o FROM v JOIN c ON v.day = c.day AND v.ts = c.e GROUP BY 1),
ip_r AS (SELECT day, ip, count(*)::BIGINT AS hits,
                row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, ip) AS r FROM v GROUP BY day, ip),
st_r AS (SELECT day, status, count(*)::BIGINT AS hits,
                row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, status) AS r FROM v GROUP BY day, status),
il AS (SELECT day, list(struct_pack(hits := hits, key := ip) ORDER BY r) AS ips FROM ip_r WHERE r <= 10 GROUP BY day),
sl AS (SELECT day, list(struct_pack(hits := hits, key := status) ORDER BY r) AS codes FROM st_r WHERE r <= 10
       GROUP BY day)
SELECT c.day, c.n AS totalRequests, c.u AS uniqueIps, c.a AS uniqueUserAgents, il.ips, sl.codes,
  struct_pack(start := {_rfc3339("c.s + to_minutes(so.o)", "so.o")},
              "end" := {_rfc3339("c.e + to_minutes(eo.o)", "eo.o")}) AS timeRange
FROM c JOIN so USING (day) JOIN eo USING (day) JOIN il USING (day) JOIN sl USING (day)
"""

URI_ERROR_HOTSPOTS_SQL = _P + """
, p AS (
  SELECT f.host, v.ts::DATE AS day, regexp_extract(v.uri, '^([^?#]*)', 1) AS path,
    count(*) FILTER (WHERE v.status BETWEEN 500 AND 599) AS errors, count(*) AS hits
  FROM valid v LEFT JOIN log_files f USING (file_id) GROUP BY 1, 2, 3
)
SELECT host, day, row_number() OVER w AS rank, path, errors, hits, errors / hits AS error_share
FROM p WHERE errors > 0
WINDOW w AS (PARTITION BY host, day ORDER BY errors DESC, path)
QUALIFY row_number() OVER w <= 10
"""

RESPONSE_TIME_QUANTILES_SQL = _P + r"""
, t AS (
  SELECT regexp_extract(uri, '^([^?#]*)', 1) AS path, list_filter(string_split(regexp_replace(line, '\r$', ''), ' '), lambda x: x <> '') AS tok
  FROM valid
), s AS (
  SELECT path, substr(tok[-1], 4)::DOUBLE AS s FROM t WHERE len(tok) > 12 AND regexp_full_match(tok[-1], 'rt=[0-9]+(\.[0-9]+)?')
), r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY s) AS i, count(*) OVER (PARTITION BY path) AS n FROM s)
SELECT path, max(n) AS requests, min(s) FILTER (WHERE i * 100 >= n * 50), min(s) FILTER (WHERE i * 100 >= n * 90),
  min(s) FILTER (WHERE i * 100 >= n * 99)
FROM r GROUP BY path
"""
