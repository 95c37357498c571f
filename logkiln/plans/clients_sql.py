"""Reference SQL (DuckDB dialect) for the client jobs and navigation, used by tests."""

from .parsing_sql import PARSED_VIEW_SQL as _P
from .rollups_sql import canonical_ip_sql

CLIENT_PROFILES_SQL = _P + """
SELECT ip, count(*)::BIGINT AS hits, coalesce(sum(resp_bytes), 0)::BIGINT AS bytes,
  count(DISTINCT uri)::BIGINT AS distinct_uris, count(DISTINCT agent_full)::BIGINT AS distinct_agents,
  (count(*) FILTER (WHERE status >= 400))::DOUBLE / count(*) AS error_share,
  (count(*) FILTER (WHERE method_bare = 'HEAD'))::DOUBLE / count(*) AS head_share,
  min(ts) AS first_seen, max(ts) AS last_seen,
  count(DISTINCT date_trunc('hour', ts))::BIGINT AS active_hours
FROM valid GROUP BY ip
"""

CLIENT_SESSIONS_SQL = _P + """
, o AS (
  SELECT ip, agent_full AS user_agent, ts, uri,
    CASE WHEN lag(ts) OVER w IS NULL OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS start
  FROM valid WINDOW w AS (PARTITION BY ip, agent_full ORDER BY ts, file_id, line_no)
), s AS (
  SELECT *, sum(start) OVER (PARTITION BY ip, user_agent ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o
)
SELECT ip, user_agent, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS requests,
  count(DISTINCT uri)::BIGINT AS distinct_uris
FROM s GROUP BY ip, user_agent, sid
"""

URI_TRANSITIONS_SQL = _P + r"""
, t AS (
  SELECT regexp_extract(referrer_bare, '^https?://(?i:shop\.example\.test)([/?].*)?$', 1) AS rest, uri
  FROM valid WHERE regexp_full_match(referrer_bare, '^https?://(?i:shop\.example\.test)([/?].*)?$')
)
SELECT CASE WHEN regexp_extract(rest, '^([^?#]*)', 1) = '' THEN '/' ELSE regexp_extract(rest, '^([^?#]*)', 1) END
         AS from_path,
       regexp_extract(uri, '^([^?#]*)', 1) AS to_path, count(*)::BIGINT AS hits
FROM t GROUP BY 1, 2
"""


def _crawler_share_sql() -> str:
    return _P + f"""
, lab AS (
  SELECT coalesce({canonical_ip_sql('ip')}, ip) AS ip, label, labeled_at FROM client_labels
),
latest AS (
  SELECT ip, label FROM lab
  QUALIFY row_number() OVER (PARTITION BY ip ORDER BY labeled_at DESC, label ASC NULLS LAST) = 1
),
d AS (
  SELECT v.ts::DATE AS day, coalesce(l.label, 'unlabelled') AS label FROM valid v LEFT JOIN latest l USING (ip)
)
SELECT day, label, count(*)::BIGINT AS hits, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY day) AS share
FROM d GROUP BY day, label
"""


CRAWLER_SHARE_BY_DAY_SQL = _crawler_share_sql()

CLIENT_LABEL_CONFLICTS_SQL = f"""
WITH b AS (
  SELECT ip, source, label, NULL AS reason, labeled_at FROM client_labels
  UNION ALL SELECT ip, source, label, reason, labeled_at FROM feed_labels
), c AS (SELECT {canonical_ip_sql('ip')} AS ip, source, label, reason, labeled_at FROM b),
l AS (
  SELECT * FROM c WHERE ip IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ip, source
    ORDER BY labeled_at DESC NULLS LAST, label NULLS LAST, reason NULLS LAST) = 1
)
SELECT ip, source, label, reason, labeled_at FROM l WHERE label IS NOT NULL
QUALIFY min(label) OVER (PARTITION BY ip) <> max(label) OVER (PARTITION BY ip)
"""

BROKEN_LINKS_SQL = _P + """
, l AS (
  SELECT regexp_extract(referrer_bare, '^([^?#]*)', 1) AS page, regexp_extract(uri, '^([^?#]*)', 1) AS path, status, ts FROM valid
)
SELECT page, path, count(*) AS hits, min(ts), max(ts),
  (SELECT max(ts) FROM l AS o WHERE o.path = l.path AND o.status BETWEEN 200 AND 399) AS last_ok
FROM l WHERE status IN (404, 410) AND page NOT IN ('', '-') GROUP BY page, path
"""

CLIENT_RETENTION_BY_WEEK_SQL = _P + """
, w AS (SELECT DISTINCT ip, date_trunc('week', ts)::DATE AS week FROM valid),
c AS (SELECT ip, min(week) AS cohort_week FROM w GROUP BY ip),
n AS (SELECT cohort_week, count(*) AS cohort_ips FROM c GROUP BY 1)
SELECT cohort_week, week, cohort_ips, count(*) AS active_ips, count(*) / cohort_ips AS share
FROM w JOIN c USING (ip) JOIN n USING (cohort_week) GROUP BY 1, 2, 3
"""
