"""Reference SQL (DuckDB dialect) for the rollup merge, used by tests.

``canonical_ip_sql`` writes the address rules as one DuckDB expression over a column:
IPv4 as written, IPv6 expanded to eight groups, lower case without leading zeros,
with the leftmost longest run of two or more zero groups written as ``::``.
"""

from .parsing_sql import PARSED_VIEW_SQL
from .traffic_sql import _rfc3339

_GROUP = "[0-9A-Fa-f]{1,4}"
_V4 = r"((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def canonical_ip_sql(c: str) -> str:
    """A DuckDB expression giving the canonical address of column ``c``, NULL if invalid."""
    def side(i: int) -> str:
        part = f"split_part(lower({c}), '::', {i})"
        return f"(CASE WHEN {part} = '' THEN []::VARCHAR[] ELSE string_split({part}, ':') END)"

    left, right = side(1), side(2)
    full = f"regexp_full_match({c}, '({_GROUP}:){{7}}{_GROUP}')"
    comp = (f"regexp_full_match({c}, '(({_GROUP}:){{0,6}}{_GROUP})?::(({_GROUP}:){{0,6}}{_GROUP})?') "
            f"AND len({left}) + len({right}) <= 7")
    groups = (f"(CASE WHEN {full} THEN string_split(lower({c}), ':') ELSE list_concat(list_concat({left}, "
              f"list_transform(range(8 - len({left}) - len({right})), lambda x: '0')), {right}) END)")
    framed = (f"(':' || array_to_string(list_transform({groups}, lambda g: coalesce(nullif(ltrim(g, '0'), ''), '0')),"
              f" ':') || ':')")
    runs = " ".join(
        f"WHEN contains({framed}, '{':0' * k}:') THEN regexp_replace({framed}, '{':0' * k}:', '::')"
        for k in range(8, 1, -1)
    )
    compressed = f"(CASE {runs} ELSE {framed} END)"
    v6 = f"regexp_replace(regexp_replace({compressed}, '^:([^:])', '\\1'), '([^:]):$', '\\1')"
    return (f"(CASE WHEN regexp_full_match({c}, '{_V4}') THEN {c} "
            f"WHEN {c} LIKE '%:%' AND ({full} OR ({comp})) THEN {v6} END)")


def _instant(t: str) -> str:
    """Seconds of RFC 3339 text with ``Z`` or ``±HH:MM``."""
    off = (f"(CASE WHEN substr({t}, 20) = 'Z' THEN 0 ELSE (CASE WHEN substr({t}, 20, 1) = '-' THEN -1 ELSE 1 END)"
           f" * (try_cast(substr({t}, 21, 2) AS INT) * 60 + try_cast(substr({t}, 24, 2) AS INT)) END)")
    return f"(epoch(try_cast(substr({t}, 1, 19) AS TIMESTAMP)) - {off} * 60)"


def merge_rows_sql(rows: str) -> str:
    """Merge the rollup rows of relation ``rows`` (a CTE name) into one report row."""
    return f"""
, ip_e AS (SELECT unnest(ips) AS e FROM {rows}),
ip_k AS (SELECT coalesce({canonical_ip_sql('e.key')}, e.key) AS key, e.hits AS hits FROM ip_e),
ips_m AS (SELECT key, sum(hits)::BIGINT AS hits FROM ip_k GROUP BY key),
code_m AS (SELECT e.key AS key, sum(e.hits)::BIGINT AS hits FROM (SELECT unnest(codes) AS e FROM {rows}) GROUP BY 1),
date_m AS (SELECT e.key AS key, sum(e.hits)::BIGINT AS hits FROM (SELECT unnest(dates) AS e FROM {rows}) GROUP BY 1),
agent_m AS (SELECT DISTINCT unnest(user_agents) AS a FROM {rows}),
starts AS (SELECT time_start AS t, {_instant('time_start')} AS s FROM {rows}
           WHERE time_start <> '0001-01-01T00:00:00Z' AND {_instant('time_start')} IS NOT NULL),
ends AS (SELECT time_end AS t, {_instant('time_end')} AS s FROM {rows}
         WHERE time_end <> '0001-01-01T00:00:00Z' AND {_instant('time_end')} IS NOT NULL)
SELECT
  (SELECT count(*)::BIGINT FROM {rows}) AS rollups,
  (SELECT coalesce(sum(file_size), 0)::BIGINT FROM {rows}) AS file_size,
  (SELECT coalesce(sum(total_requests), 0)::BIGINT FROM {rows}) AS total_requests,
  (SELECT coalesce(sum(parse_errors), 0)::BIGINT FROM {rows}) AS parse_errors,
  (SELECT t FROM starts ORDER BY s, t LIMIT 1) AS time_start,
  (SELECT t FROM ends ORDER BY s DESC, t LIMIT 1) AS time_end,
  coalesce((SELECT list(struct_pack(hits := hits, key := key) ORDER BY hits DESC, key) FROM ips_m), []) AS ips,
  coalesce((SELECT list(struct_pack(hits := hits, key := key) ORDER BY hits DESC, key) FROM code_m), []) AS codes,
  coalesce((SELECT list(struct_pack(hits := hits, key := key) ORDER BY hits DESC, key) FROM date_m), []) AS dates,
  coalesce((SELECT list(a ORDER BY a) FROM agent_m), []) AS user_agents
"""


MERGE_ROLLUPS_SQL = """
WITH r AS (SELECT * FROM rollups QUALIFY row_number() OVER (PARTITION BY rollup_id) = 1)
""" + merge_rows_sql("r")


def _upsert_ctes() -> str:
    hour_key = _rfc3339("date_trunc('hour', local_ts)", "tz_offset_min")
    return PARSED_VIEW_SQL + f"""
, lf AS (SELECT file_id, host, (opened_at AT TIME ZONE 'UTC')::DATE AS day FROM log_files),
pl AS (SELECT p2.*, lf.host, lf.day FROM p2 JOIN lf USING (file_id)),
fs AS (
  SELECT host, day, sum(octet_length(encode(line)) + 1)::BIGINT AS file_size,
    count(*) FILTER (WHERE error IS NULL)::BIGINT AS total_requests, count(error)::BIGINT AS parse_errors,
    min(ts) AS s, max(ts) AS e
  FROM pl GROUP BY host, day
),
so AS (SELECT pl.host, pl.day, min(pl.tz_offset_min) AS o FROM pl JOIN fs ON pl.host = fs.host AND pl.day = fs.day
       AND pl.ts = fs.s WHERE pl.error IS NULL GROUP BY 1, 2),
eo AS (SELECT pl.host, pl.day, min(pl.tz_offset_min) AS o FROM pl JOIN fs ON pl.host = fs.host AND pl.day = fs.day
       AND pl.ts = fs.e WHERE pl.error IS NULL GROUP BY 1, 2),
fi AS (SELECT host, day, list(struct_pack(hits := n, key := ip) ORDER BY n DESC, ip) AS ips
       FROM (SELECT host, day, ip, count(*)::BIGINT AS n FROM pl WHERE error IS NULL GROUP BY 1, 2, 3) GROUP BY 1, 2),
fc AS (SELECT host, day, list(struct_pack(hits := n, key := status) ORDER BY n DESC, status) AS codes
       FROM (SELECT host, day, status, count(*)::BIGINT AS n FROM pl WHERE error IS NULL GROUP BY 1, 2, 3) GROUP BY 1, 2),
fd AS (SELECT host, day, list(struct_pack(hits := n, key := k) ORDER BY n DESC, k) AS dates
       FROM (SELECT host, day, {hour_key} AS k, count(*)::BIGINT AS n FROM pl WHERE error IS NULL GROUP BY 1, 2, 3)
       GROUP BY 1, 2),
fa AS (SELECT host, day, list(DISTINCT user_agent ORDER BY user_agent) AS user_agents
       FROM pl WHERE error IS NULL GROUP BY 1, 2),
fresh AS (
  SELECT fs.host, fs.day, fs.file_size, fs.total_requests, fs.parse_errors,
    CASE WHEN fs.s IS NOT NULL THEN {_rfc3339("fs.s + to_minutes(so.o)", "so.o")} END AS time_start,
    CASE WHEN fs.e IS NOT NULL THEN {_rfc3339("fs.e + to_minutes(eo.o)", "eo.o")} END AS time_end,
    coalesce(fi.ips, []) AS ips, coalesce(fc.codes, []) AS codes, coalesce(fd.dates, []) AS dates,
    coalesce(fa.user_agents, []) AS user_agents
  FROM fs LEFT JOIN so USING (host, day) LEFT JOIN eo USING (host, day) LEFT JOIN fi USING (host, day)
  LEFT JOIN fc USING (host, day) LEFT JOIN fd USING (host, day) LEFT JOIN fa USING (host, day)
),
stored AS (SELECT * FROM rollups QUALIFY row_number() OVER (PARTITION BY rollup_id) = 1),
latest AS (SELECT * FROM stored QUALIFY row_number() OVER (PARTITION BY host, day ORDER BY stored_at DESC, rollup_id DESC) = 1),
u AS (
  SELECT host, day, file_size, total_requests, parse_errors, time_start, time_end, ips, codes, dates, user_agents,
    false AS fresh
  FROM latest l WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.host = l.host AND f.day = l.day)
  UNION ALL
  SELECT host, day, file_size, total_requests, parse_errors, time_start, time_end, ips, codes, dates, user_agents,
    true AS fresh
  FROM fresh
)
"""


UPSERT_DAILY_ROLLUPS_SQL = _upsert_ctes() + "SELECT * FROM u"

REPORT_ALL_TIME_SQL = _upsert_ctes() + merge_rows_sql("u")

ROLLUP_AUDIT_SQL = """
WITH r AS (
  SELECT DISTINCT ON (rollup_id) host, day,
    coalesce(list_sum(list_transform(ips, lambda x: x.hits)), 0) <> total_requests
    OR coalesce(list_sum(list_transform(codes, lambda x: x.hits)), 0) <> total_requests
    OR coalesce(list_sum(list_transform(dates, lambda x: x.hits)), 0) <> total_requests AS unsound
  FROM rollups
), d AS (
  SELECT host, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM r GROUP BY host
)
SELECT d.host, d.day, count(r.host) AS reports, count(*) FILTER (WHERE r.unsound) AS unsound
FROM d LEFT JOIN r ON r.host = d.host AND r.day = d.day GROUP BY 1, 2 HAVING reports <> 1 OR unsound <> 0
"""
