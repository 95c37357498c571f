"""Reading requests out of lines that the parser rejects.

The parser splits a line at spaces only, so one space inside a URI, or a tab between
two fields, is enough for it to reject the line. Here brackets and quotes tell where a
field ends. Such lines are often attacks, which traffic reports would not show otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ipaddr import canonical_ip
from ..functions.logtime import log_time_fields
from ..functions.tokens import bounded_unsigned
from .parse import MAX_BYTES, MAX_STATUS, REQUEST_COLUMNS

GAP = r"[ \t]++"
WORD = r"([^ \t]++)"
# a quote ends the text only before a gap or the end of the line
QUOTED = r'"(?>(.*?)"(?=[ \t]|\z))'
# address, ident, user, date, offset, request, status, bytes, the rest
LINE = (r"(?s)\A[ \t]*+" + GAP.join([WORD, WORD, WORD, r"\[([^ \t\]]++)" + GAP + r"([^ \t\]]++)\]", QUOTED, WORD, WORD])
        + r"(.*)\z")
# method, URI, protocol; the URI may hold spaces
REQUEST = r"(?s)\A[ \t]*+" + WORD + GAP + r"([^ \t](?:.*[^ \t])?)" + GAP + r"(HTTP/[^ \t]*+)[ \t]*+\z"


def _quoted_at(rest: Column, place: int) -> Column:
    """The quoted text at ``place`` (from 1) of ``rest``, NULL unless all up to it are quoted and closed."""
    pattern = r"(?s)\A" + (GAP + QUOTED) * place
    return F.when(rest.rlike(pattern), F.regexp_extract(rest, pattern, place))


def _groups(text: str, pattern: str, names: list[str]) -> dict[str, Column]:
    return {name: F.regexp_extract(text, pattern, i) for i, name in enumerate(names, 1)}


def _once(df: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """Add ``fields`` through a generator, so that Spark works them out once for each row, however often they are used."""
    return df.select(*keep, F.inline(F.array(F.struct(*[field.alias(name) for name, field in fields.items()]))))


def recover_requests(rejected: DataFrame) -> DataFrame:
    """The requests of ``rejected`` lines (``line``, ``error`` and keys) that can be read after all.

    Address, time, status and bytes must be valid as for any other line, but bytes may be
    ``-``, which counts as 0. A missing referrer or agent is NULL. Other lines are left out.
    """
    keep = [c for c in rejected.columns if c != "line"]
    text = F.regexp_replace("line", r"\r\z", "")
    whole = rejected.select(*keep, F.explode(F.array(text)).alias("_text")).where(F.col("_text").rlike(LINE))
    fields = _once(whole, keep, _groups("_text", LINE, ["_address", "_ident", "user", "_date", "_offset", "_request", "_status", "_bytes", "_rest"]))
    fields = fields.where(F.col("_request").rlike(REQUEST))
    size = F.when(F.col("_bytes") == "-", F.lit(0).cast("bigint")).otherwise(bounded_unsigned(F.col("_bytes"), MAX_BYTES))
    typed = _once(fields, keep, {
        "ip": canonical_ip(F.col("_address")),
        "user": F.col("user"),
        **log_time_fields(F.concat_ws(" ", "_date", "_offset")),
        **_groups("_request", REQUEST, ["method", "uri", "protocol"]),
        "status": bounded_unsigned(F.col("_status"), MAX_STATUS).cast("int"),
        "resp_bytes": size,
        "referrer": _quoted_at(F.col("_rest"), 1),
        "user_agent": _quoted_at(F.col("_rest"), 2),
    })
    return typed.dropna(subset=["ip", "ts", "status", "resp_bytes"]).select(*keep, *REQUEST_COLUMNS)
