"""Reference SQL (DuckDB dialect) for the streaming jobs' final results, used by tests.

After a stream is drained its result equals a batch answer over the whole table, so
most of these are the batch queries' SQL.
"""

from ..plans.ingest_sql import DISTINCT_LINES_SQL, INGEST_ACCESS_LOGS_SQL
from ..plans.parsing_sql import PARSED_VIEW_SQL as _P
from ..plans.traffic_sql import HITS_BY_HOUR_SQL, TOP_IPS_SQL

STREAM_INGEST_LINES_SQL = INGEST_ACCESS_LOGS_SQL
STREAM_DEDUPE_LINES_SQL = DISTINCT_LINES_SQL
STREAM_HITS_BY_HOUR_SQL = HITS_BY_HOUR_SQL
STREAM_TOP_IPS_SQL = TOP_IPS_SQL

STREAM_UNIQUE_IPS_BY_HOUR_SQL = _P + """
SELECT date_trunc('hour', ts) AS hour, count(DISTINCT ip)::BIGINT AS unique_ips, count(*)::BIGINT AS hits
FROM valid GROUP BY 1
"""

STREAM_ERROR_ALERTS_SQL = _P + """
, m AS (
  SELECT date_trunc('minute', ts) AS minute, count(*)::BIGINT AS hits,
    count(*) FILTER (WHERE status BETWEEN 500 AND 599)::BIGINT AS s5xx
  FROM valid GROUP BY 1
)
SELECT minute, hits, s5xx, s5xx::DOUBLE / hits AS share FROM m WHERE s5xx > 0.05 * hits AND hits >= 20
"""

STREAM_FAILURE_BURSTS_SQL = _P + """
, b AS (
  SELECT ip, ts, count(*) OVER (PARTITION BY ip ORDER BY ts RANGE BETWEEN INTERVAL 599 SECOND PRECEDING AND CURRENT ROW) AS burst
  FROM valid WHERE status BETWEEN 400 AND 499
)
SELECT ip, count(*), max(burst), min(ts) FILTER (WHERE burst >= 5) FROM b GROUP BY ip
"""
