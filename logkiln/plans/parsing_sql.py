"""Reference SQL (DuckDB dialect) for the parse, used by tests to check the Spark jobs.

``PARSED_LINES_SQL`` is a CTE list ending in ``parsed``: one row per distinct
``(file_id, line_no)`` of ``access_lines`` with the request columns of the default
parse, ``agent_full`` (the whole quoted agent), ``referrer_bare`` (quotes removed)
and ``error``. It is written from the rules, not from the Spark code: tokens from
``string_split``, time fields from ``strptime``, addresses from RE2 patterns.
"""

PARSED_LINES_SQL = r"""
WITH lines AS (
  SELECT DISTINCT file_id, line_no, value FROM access_lines
),
tok AS (
  SELECT file_id, line_no, value,
         list_filter(string_split(value, ' '), lambda x: x <> '') AS t
  FROM lines
),
fields AS (
  SELECT file_id, line_no, value, t,
         t[1] AS ip_raw, t[3] AS usr,
         CASE WHEN len(t) >= 4 THEN trim(t[4] || ' ' || coalesce(t[5], ''), '[]') END AS draw,
         t[6] AS m, t[7] AS u, t[8] AS p, t[9] AS st, t[10] AS rb, t[11] AS ref, t[12] AS ag
  FROM tok
),
v6pre AS (
  SELECT *,
    CASE WHEN split_part(lower(ip_raw), '::', 1) = '' THEN []::VARCHAR[]
         ELSE string_split(split_part(lower(ip_raw), '::', 1), ':') END AS l6,
    CASE WHEN split_part(lower(ip_raw), '::', 2) = '' THEN []::VARCHAR[]
         ELSE string_split(split_part(lower(ip_raw), '::', 2), ':') END AS r6,
    regexp_extract(value, '^ *([^ ]+ +){11}([^ ].*)$', 2) AS rest11
  FROM fields
),
v6 AS (
  SELECT *,
    CASE
      WHEN ip_raw IS NULL OR ip_raw NOT LIKE '%:%' THEN NULL
      WHEN regexp_full_match(ip_raw, '([0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}')
        THEN string_split(lower(ip_raw), ':')
      WHEN regexp_full_match(ip_raw, '(([0-9A-Fa-f]{1,4}:){0,6}[0-9A-Fa-f]{1,4})?::(([0-9A-Fa-f]{1,4}:){0,6}[0-9A-Fa-f]{1,4})?')
           AND len(l6) + len(r6) <= 7
        THEN list_concat(list_concat(l6, list_transform(range(8 - len(l6) - len(r6)), lambda x: '0')), r6)
    END AS groups8,
    CASE WHEN starts_with(rest11, '"') THEN substr(rest11, 2) ELSE rest11 END AS rest_open
  FROM v6pre
),
v6c AS (
  SELECT *,
    ':' || array_to_string(list_transform(groups8, lambda g: coalesce(nullif(ltrim(g, '0'), ''), '0')), ':') || ':' AS framed
  FROM v6
),
ipc AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(coalesce(ip_raw, ''), '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])') THEN ip_raw
      WHEN groups8 IS NULL THEN NULL
      ELSE regexp_replace(regexp_replace(
        CASE
          WHEN contains(framed, ':0:0:0:0:0:0:0:0:') THEN replace(framed, ':0:0:0:0:0:0:0:0:', '::')
          WHEN contains(framed, ':0:0:0:0:0:0:0:') THEN regexp_replace(framed, ':0:0:0:0:0:0:0:', '::')
          WHEN contains(framed, ':0:0:0:0:0:0:') THEN regexp_replace(framed, ':0:0:0:0:0:0:', '::')
          WHEN contains(framed, ':0:0:0:0:0:') THEN regexp_replace(framed, ':0:0:0:0:0:', '::')
          WHEN contains(framed, ':0:0:0:0:') THEN regexp_replace(framed, ':0:0:0:0:', '::')
          WHEN contains(framed, ':0:0:0:') THEN regexp_replace(framed, ':0:0:0:', '::')
          WHEN contains(framed, ':0:0:') THEN regexp_replace(framed, ':0:0:', '::')
          ELSE framed
        END, '^:([^:])', '\1'), '([^:]):$', '\1')
    END AS ip
  FROM v6c
),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(draw, ''), '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
              AND try_cast(substr(draw, 23, 2) AS INT) <= 23 AND try_cast(substr(draw, 25, 2) AS INT) <= 59
         THEN try_strptime(substr(draw, 1, 20), '%d/%b/%Y:%H:%M:%S') END AS local_ts,
    CASE WHEN substr(draw, 22, 1) = '-' THEN -1 ELSE 1 END
      * (try_cast(substr(draw, 23, 2) AS INT) * 60 + try_cast(substr(draw, 25, 2) AS INT)) AS off_min
  FROM ipc
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(st, ''), '[0-9]+') AND length(ltrim(st, '0')) <= 5
              AND coalesce(nullif(ltrim(st, '0'), ''), '0')::BIGINT <= 65535
         THEN coalesce(nullif(ltrim(st, '0'), ''), '0')::INT END AS status_v,
    CASE WHEN regexp_full_match(coalesce(rb, ''), '[0-9]+') AND length(ltrim(rb, '0')) <= 10
              AND coalesce(nullif(ltrim(rb, '0'), ''), '0')::BIGINT <= 4294967295
         THEN coalesce(nullif(ltrim(rb, '0'), ''), '0')::BIGINT END AS bytes_v
  FROM timed
),
first_failure AS (
  SELECT *,
    CASE
      WHEN ip_raw IS NULL THEN 'ip_empty'
      WHEN ip IS NULL THEN 'ip_invalid'
      WHEN usr IS NULL THEN 'user_empty'
      WHEN local_ts IS NULL THEN 'date_invalid'
      WHEN m IS NULL THEN 'method_empty'
      WHEN u IS NULL THEN 'uri_empty'
      WHEN p IS NULL THEN 'protocol_empty'
      WHEN status_v IS NULL THEN 'status_invalid'
      WHEN bytes_v IS NULL THEN 'bytes_invalid'
      WHEN ref IS NULL THEN 'referrer_empty'
      WHEN ag IS NULL THEN 'user_agent_empty'
    END AS error
  FROM typed
),
parsed AS (
  SELECT file_id, line_no, value AS line,
    CASE WHEN error IS NULL THEN ip END AS ip,
    CASE WHEN error IS NULL THEN usr END AS "user",
    CASE WHEN error IS NULL THEN local_ts - to_minutes(off_min) END AS ts,
    CASE WHEN error IS NULL THEN local_ts END AS local_ts,
    CASE WHEN error IS NULL THEN off_min::INT END AS tz_offset_min,
    CASE WHEN error IS NULL THEN m END AS method,
    CASE WHEN error IS NULL THEN u END AS uri,
    CASE WHEN error IS NULL THEN p END AS protocol,
    CASE WHEN error IS NULL THEN status_v END AS status,
    CASE WHEN error IS NULL THEN bytes_v END AS resp_bytes,
    CASE WHEN error IS NULL THEN ref END AS referrer,
    CASE WHEN error IS NULL THEN ag END AS user_agent,
    CASE WHEN error IS NULL THEN
      CASE WHEN starts_with(ref, '"') THEN substr(ref, 2) ELSE ref END END AS _ref1,
    CASE WHEN error IS NULL THEN
      CASE WHEN starts_with(m, '"') THEN substr(m, 2) ELSE m END END AS method_bare,
    CASE WHEN error IS NULL THEN
      CASE WHEN ends_with(p, '"') THEN substr(p, 1, length(p) - 1) ELSE p END END AS protocol_bare,
    CASE WHEN error IS NULL THEN
      CASE WHEN regexp_matches(rest_open, '"( |\r?$)') THEN regexp_extract(rest_open, '^(.*?)"( |\r?$)', 1) ELSE rest_open END
    END AS agent_full,
    error
  FROM first_failure
)
"""

# The default-parse view of ``parsed`` plus the unquoted referrer.
PARSED_VIEW_SQL = PARSED_LINES_SQL + r""",
p2 AS (
  SELECT *, CASE WHEN ends_with(_ref1, '"') THEN substr(_ref1, 1, length(_ref1) - 1) ELSE _ref1 END AS referrer_bare
  FROM parsed
),
valid AS (SELECT * FROM p2 WHERE error IS NULL)
"""

PARSE_ACCESS_LOG_SQL = PARSED_VIEW_SQL + """
SELECT file_id, line_no, line, ip, "user", ts, local_ts, tz_offset_min, method, uri, protocol,
       status, resp_bytes, referrer, user_agent, error
FROM p2
"""

PARSE_ACCESS_LOG_UNQUOTED_SQL = PARSED_VIEW_SQL + """
SELECT file_id, line_no, line, ip, "user", ts, local_ts, tz_offset_min, method_bare AS method, uri,
       protocol_bare AS protocol, status, resp_bytes, referrer_bare AS referrer,
       agent_full AS user_agent, error
FROM p2
"""

VALID_REQUESTS_SQL = PARSED_VIEW_SQL + """
SELECT file_id, line_no, ip, "user", ts, local_ts, tz_offset_min, method, uri, protocol,
       status, resp_bytes, referrer, user_agent
FROM valid
"""

REJECTED_LINES_SQL = PARSED_VIEW_SQL + """
SELECT file_id, line_no, line, error FROM p2 WHERE error IS NOT NULL
"""
