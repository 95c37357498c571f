"""Parsing raw combined-format lines into typed requests.

``parse_access_log`` keeps every input row and never raises: a valid line gets its
typed fields and a NULL ``error``; a bad one gets NULL fields and the name of the
first rule it breaks. The checks run in this order (tokens count from 0):

====  =================================================  ====================
tok   rule                                               error
====  =================================================  ====================
0     present                                            ``ip_empty``
0     a valid IPv4 or IPv6 address                       ``ip_invalid``
2     present                                            ``user_empty``
3, 4  joined and bracket-trimmed, a real log time        ``date_invalid``
5     present                                            ``method_empty``
6     present                                            ``uri_empty``
7     present                                            ``protocol_empty``
8     ASCII digits, at most 65535                        ``status_invalid``
9     ASCII digits, at most 4294967295                   ``bytes_invalid``
10    present                                            ``referrer_empty``
11    present                                            ``user_agent_empty``
====  =================================================  ====================

By default quotes stay on method, protocol, referrer and agent, and the agent is
token 11 only (its first word). ``unquote=True`` strips those quotes and takes the
whole quoted agent; both modes accept and reject exactly the same lines.

Plan shape: the tokens are produced by a one-element ``explode`` and the parsed
record by a one-element ``inline``. Both are generators, which Catalyst does not
push filters through, so ``split`` and every check run once per line even when a
later filter on ``error`` is pushed down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ipaddr import with_canonical_ip
from ..functions.logtime import log_time_fields, raw_log_time, truncate_local
from ..functions.tokens import bounded_unsigned, split_tokens, token

# Error codes, in the order the checks run.
ERROR_CODES = [
    "ip_empty",
    "ip_invalid",
    "user_empty",
    "date_invalid",
    "method_empty",
    "uri_empty",
    "protocol_empty",
    "status_invalid",
    "bytes_invalid",
    "referrer_empty",
    "user_agent_empty",
]

REQUEST_COLUMNS = [
    "ip", "user", "ts", "local_ts", "tz_offset_min", "method", "uri", "protocol",
    "status", "resp_bytes", "referrer", "user_agent",
]

MAX_STATUS = 65535
MAX_BYTES = 4294967295


def _strip_leading_quote(c: Column) -> Column:
    return F.when(c.startswith('"'), F.substring(c, 2, 1 << 30)).otherwise(c)


def _strip_trailing_quote(c: Column) -> Column:
    return F.when(c.endswith('"'), F.substr(c, F.lit(1), F.length(c) - 1)).otherwise(c)


# Token 11 without its opening quote, up to the first quote that closes a token. No part of it
# ever gives back what it took, so the time is linear in the length of the line.
_AGENT_PATTERN = r'^ *+(?:[^ ]++ ++){11}"?+([^"]*+(?:"(?! |\r?\z)[^"]*+)*+)'


def _full_agent(value: Column) -> Column:
    """Whole quoted agent: from token 11, after its opening quote, up to the first
    quote that closes a token (followed by a space, the end or a last carriage return),
    else to the end."""
    return F.regexp_extract(value, _AGENT_PATTERN, 1)


def _tokens_stage(lines: DataFrame, value: str) -> DataFrame:
    keep = [c for c in lines.columns if c != value]
    return lines.select(
        *keep,
        F.col(value).alias("line"),
        F.explode(F.array(split_tokens(F.col(value)))).alias("_tok"),
    )


def _checks(tok: Column) -> dict[str, Column]:
    """Typed candidates for every field; NULL where a field is missing or invalid."""
    ip_raw = token(tok, 0)
    time = log_time_fields(F.col("_time_raw"))
    return {
        "_ip_raw": ip_raw,
        "_user": token(tok, 2),
        "_ts": time["ts"],
        "_local_ts": time["local_ts"],
        "_offset": time["tz_offset_min"],
        "_method": token(tok, 5),
        "_uri": token(tok, 6),
        "_protocol": token(tok, 7),
        "_status": bounded_unsigned(token(tok, 8), MAX_STATUS).cast("int"),
        "_bytes": bounded_unsigned(token(tok, 9), MAX_BYTES),
        "_referrer": token(tok, 10),
        "_agent": token(tok, 11),
    }


def _error(c) -> Column:
    rules = [
        (c["_ip_raw"].isNull(), "ip_empty"),
        (c["_ip"].isNull(), "ip_invalid"),
        (c["_user"].isNull(), "user_empty"),
        (c["_ts"].isNull(), "date_invalid"),
        (c["_method"].isNull(), "method_empty"),
        (c["_uri"].isNull(), "uri_empty"),
        (c["_protocol"].isNull(), "protocol_empty"),
        (c["_status"].isNull(), "status_invalid"),
        (c["_bytes"].isNull(), "bytes_invalid"),
        (c["_referrer"].isNull(), "referrer_empty"),
        (c["_agent"].isNull(), "user_agent_empty"),
    ]
    expr = None
    for cond, code in rules:
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def parse_access_log(lines: DataFrame, unquote: bool = False, value: str = "value") -> DataFrame:
    """Parse every row of ``lines`` (a text column ``value``) into the request schema.

    Other input columns (such as ``file_id`` and ``line_no``) are carried through in
    front. Output adds ``line`` (the raw text), the twelve request columns and
    ``error``. Every row is kept; nothing raises.
    """
    staged = _tokens_stage(lines, value)
    keep = [c for c in staged.columns if c not in ("line", "_tok")]
    tok = F.col("_tok")
    staged = staged.withColumn("_time_raw", raw_log_time(token(tok, 3), token(tok, 4)))
    line = F.col("line")
    c = {name: expr.alias(name) for name, expr in _checks(tok).items()}
    checked = with_canonical_ip(staged.select(*keep, "line", *c.values()), "_ip_raw", "_ip")
    col = {name: F.col(name) for name in [*c, "_ip"]}
    # The first failing rule, computed once per line and referenced by every field.
    checked = checked.withColumn("_error", _error(col))
    error = F.col("_error")
    ok = error.isNull()

    method, protocol, referrer, agent = col["_method"], col["_protocol"], col["_referrer"], col["_agent"]
    if unquote:
        method = _strip_leading_quote(method)
        protocol = _strip_trailing_quote(protocol)
        referrer = _strip_trailing_quote(_strip_leading_quote(referrer))
        agent = _full_agent(line)

    fields = [
        col["_ip"].alias("ip"),
        col["_user"].alias("user"),
        col["_ts"].alias("ts"),
        col["_local_ts"].alias("local_ts"),
        col["_offset"].alias("tz_offset_min"),
        method.alias("method"),
        col["_uri"].alias("uri"),
        protocol.alias("protocol"),
        col["_status"].alias("status"),
        col["_bytes"].alias("resp_bytes"),
        referrer.alias("referrer"),
        agent.alias("user_agent"),
    ]
    record = F.struct(
        *[F.when(ok, f).alias(name) for f, name in zip(fields, REQUEST_COLUMNS)],
        error.alias("error"),
    )
    return checked.select(*keep, "line", F.inline(F.array(record)))


def valid_requests(parsed: DataFrame) -> DataFrame:
    """Rows that parsed, without ``line`` and ``error``."""
    return parsed.where(F.col("error").isNull()).drop("line", "error")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rows that failed, as the carried keys plus ``line`` and ``error``."""
    keep = [c for c in parsed.columns if c not in REQUEST_COLUMNS]
    return parsed.where(F.col("error").isNotNull()).select(*keep)


def normalize_ips(df: DataFrame, col: str = "ip", out: str | None = None) -> DataFrame:
    """Replace (or add as ``out``) ``col`` with its canonical address, NULL when invalid."""
    return with_canonical_ip(df, col, out or col)


def parse_log_times(df: DataFrame, col: str = "raw") -> DataFrame:
    """Add ``ts``, ``local_ts`` and ``tz_offset_min`` parsed from the raw log-time column."""
    return df.withColumns(log_time_fields(F.col(col)))


def bucket_time(requests: DataFrame, by: str = "none") -> DataFrame:
    """Add ``bucket``: ``local_ts`` itself, or the start of its local hour or day."""
    return requests.withColumn("bucket", truncate_local(F.col("local_ts"), by))


def raw_time_tokens(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``raw``: tokens 3 and 4 joined and bracket-trimmed (NULL under four tokens)."""
    tok = split_tokens(F.col(value))
    return lines.withColumn("raw", raw_log_time(token(tok, 3), token(tok, 4)))


def first_token(lines: DataFrame, value: str = "value", out: str = "raw") -> DataFrame:
    """Add token 0 of each line as ``out`` (NULL for a line without tokens)."""
    return lines.withColumn(out, token(split_tokens(F.col(value)), 0))
