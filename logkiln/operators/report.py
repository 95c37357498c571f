"""The one-row traffic report and the merge of stored partial reports.

``build_report`` reads a parsed line table once: a single grouping-sets aggregation
produces the hit tables by address, status, time bucket and agent plus the global
counters (requests, errors, input bytes, earliest and latest instant). That result
is far smaller than the input; it is written once to the shared checkpoint folder
and every list and counter of the report is taken from the written copy with
bounded top-N selections. (Left to itself, Catalyst pushes each list's filter on
the grouping id into the aggregation and prunes it differently per list, which
would scan and parse the input once per list.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.logtime import rfc3339, truncate_local
from ..session import checkpointed
from .hits import check_bucket, check_top, time_range_columns, top_hits, earliest_key, latest_key

HIT_LIST = T.ArrayType(T.StructType([T.StructField("hits", T.LongType()), T.StructField("key", T.StringType())]))
CODE_LIST = T.ArrayType(T.StructType([T.StructField("hits", T.LongType()), T.StructField("key", T.IntegerType())]))

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("ips", HIT_LIST),
        T.StructField("codes", CODE_LIST),
        T.StructField("dates", HIT_LIST),
        T.StructField("totalRequests", T.LongType()),
        T.StructField("uniqueIps", T.LongType()),
        T.StructField("uniqueUserAgents", T.LongType()),
        T.StructField("statusCodes", CODE_LIST),
        T.StructField("userAgents", T.MapType(T.StringType(), T.BooleanType())),
        T.StructField(
            "timeRange", T.StructType([T.StructField("start", T.StringType()), T.StructField("end", T.StringType())])
        ),
        T.StructField(
            "processingStats",
            T.StructType([T.StructField("fileSize", T.LongType()), T.StructField("parseErrors", T.LongType())]),
        ),
    ]
)

_DIMS = ["ip", "status", "bucket", "tz_offset_min", "user_agent"]
_SETS = {"ip": ["ip"], "status": ["status"], "date": ["bucket", "tz_offset_min"], "agent": ["user_agent"], "all": []}


def _gid(members) -> int:
    """Spark's grouping_id of a set: one bit per dimension, set when it is aggregated away."""
    bits = 0
    for d in _DIMS:
        bits = (bits << 1) | (0 if d in members else 1)
    return bits


def report_inputs(parsed: DataFrame, dates_by: str = "none", keep=()) -> DataFrame:
    """The narrow columns the report needs from a parsed line table (plus ``keep``)."""
    check_bucket(dates_by)
    return parsed.select(
        *keep,
        "error",
        "ip",
        "status",
        truncate_local(F.col("local_ts"), dates_by).alias("bucket"),
        "tz_offset_min",
        "user_agent",
        "ts",
        (F.octet_length("line") + 1).cast("bigint").alias("_bytes"),
    )


def report_aggregate(narrow: DataFrame) -> DataFrame:
    """One grouping-sets pass: per-set hit counts plus the global counters."""
    valid = F.col("error").isNull()
    return narrow.groupingSets([_SETS[k] for k in _SETS], *_DIMS).agg(
        F.count(F.when(valid, 1)).alias("hits"),
        F.count("error").alias("errors"),
        F.sum("_bytes").alias("bytes"),
        F.min(F.when(valid, earliest_key(F.col("ts"), F.col("tz_offset_min")))).alias("_first"),
        F.max(F.when(valid, latest_key(F.col("ts"), F.col("tz_offset_min")))).alias("_last"),
        F.grouping_id().alias("gid"),
    )


def _set_rows(agg: DataFrame, name: str) -> DataFrame:
    keys = _SETS[name]
    rows = agg.where(F.col("gid") == _gid(keys))
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows


def _packed_list(top: DataFrame, key: Column, order: list[Column]) -> DataFrame:
    """Pack a small ordered list into one row of ``array<struct<hits, key>>``, in order."""
    ranked = top.select(F.struct(*order, F.col("hits").alias("hits"), key.alias("key")).alias("e"))
    packed = ranked.agg(F.sort_array(F.collect_list("e")).alias("arr"))
    return packed.select(F.transform("arr", lambda e: F.struct(e["hits"].alias("hits"), e["key"].alias("key"))).alias("v"))


def _order_cols(desc: bool, keys: list[Column]) -> list[Column]:
    first = (-F.col("hits")) if desc else F.col("hits")
    return [first.alias("_o0"), *[k.alias(f"_o{i + 1}") for i, k in enumerate(keys)]]


def build_report(narrow: DataFrame, top: int = 10, desc: bool = True) -> DataFrame:
    """The one-row report of :data:`REPORT_SCHEMA` from :func:`report_inputs` rows."""
    check_top(top)
    agg = checkpointed(report_aggregate(narrow))

    def top_list(name: str, key: Column, sort_keys: list[str]) -> DataFrame:
        rows = _set_rows(agg, name).select(*sort_keys, "hits", key.alias("_key"))
        best = top_hits(rows, sort_keys, top, desc)
        return _packed_list(best, F.col("_key"), _order_cols(desc, [F.col(k) for k in sort_keys]))

    ips = top_list("ip", F.col("ip"), ["ip"]).withColumnRenamed("v", "ips")
    codes = top_list("status", F.col("status"), ["status"]).withColumnRenamed("v", "codes")
    dates = top_list("date", rfc3339(F.col("bucket"), F.col("tz_offset_min")), ["bucket", "tz_offset_min"])
    dates = dates.withColumnRenamed("v", "dates")

    # Every status code is in the full distribution; there are at most 65,536 of them.
    status_rows = _set_rows(agg, "status").select("status", "hits")
    status_codes = _packed_list(status_rows, F.col("status"), _order_cols(True, [F.col("status")]))
    status_codes = status_codes.withColumnRenamed("v", "statusCodes")

    uniques = agg.where(F.col("gid").isin(_gid(["ip"]), _gid(["user_agent"]))).agg(
        F.count(F.when((F.col("gid") == _gid(["ip"])) & F.col("ip").isNotNull(), 1)).alias("uniqueIps"),
        F.count(F.when((F.col("gid") == _gid(["user_agent"])) & F.col("user_agent").isNotNull(), 1)).alias(
            "uniqueUserAgents"
        ),
    )
    totals = agg.where(F.col("gid") == _gid([])).select("hits", "errors", "bytes", "_first", "_last")
    tr = time_range_columns()
    overall = totals.agg(
        F.coalesce(F.sum("hits"), F.lit(0)).cast("bigint").alias("totalRequests"),
        F.coalesce(F.sum("errors"), F.lit(0)).cast("bigint").alias("_errors"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("_bytes"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
    ).select(
        "totalRequests",
        F.struct(tr["start"].alias("start"), tr["end"].alias("end")).alias("timeRange"),
        F.struct(F.col("_bytes").alias("fileSize"), F.col("_errors").alias("parseErrors")).alias("processingStats"),
    )
    report = ips.crossJoin(codes).crossJoin(dates).crossJoin(overall).crossJoin(uniques).crossJoin(status_codes)
    return report.select(
        F.col("ips").cast(HIT_LIST),
        F.col("codes").cast(CODE_LIST),
        F.col("dates").cast(HIT_LIST),
        "totalRequests",
        F.col("uniqueIps").cast("bigint"),
        F.col("uniqueUserAgents").cast("bigint"),
        F.col("statusCodes").cast(CODE_LIST),
        F.lit(None).cast(T.MapType(T.StringType(), T.BooleanType())).alias("userAgents"),
        "timeRange",
        "processingStats",
    )
