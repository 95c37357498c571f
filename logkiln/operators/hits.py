"""Hit tables, counters, top-N lists and ranks over typed requests.

All aggregations are exact hash aggregations with map-side partial counts, which
also absorb hot keys (one client can hold a large share of all requests). Top-N
lists plan as ``TakeOrderedAndProject``: each partition keeps its best N and only
those reach the final sort, so a list never gathers a whole hit table in one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.logtime import instant_to_local, rfc3339, truncate_local

BUCKETS = ("none", "hour", "day")


def check_top(n: int) -> None:
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError(f"top must be a positive integer, not {n!r}")


def check_bucket(by: str) -> None:
    if by not in BUCKETS:
        raise ValueError(f"dates_by must be one of {BUCKETS}, not {by!r}")


def total_requests(requests: DataFrame) -> DataFrame:
    """One row: ``requests``, the number of rows."""
    return requests.agg(F.count(F.lit(1)).alias("requests"))


def parse_error_count(parsed: DataFrame) -> DataFrame:
    """One row: ``parse_errors`` (rows with an error) and ``lines`` (all rows)."""
    return parsed.agg(
        F.count("error").alias("parse_errors"),
        F.count(F.lit(1)).alias("lines"),
    )


def hit_table(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Requests per key: ``(*keys, hits)``."""
    return requests.groupBy(*keys).agg(F.count(F.lit(1)).alias("hits"))


def hits_by_ip(requests: DataFrame) -> DataFrame:
    return hit_table(requests, ["ip"])


def hits_by_status(requests: DataFrame) -> DataFrame:
    return hit_table(requests, ["status"])


def hits_by_time(requests: DataFrame, by: str = "none") -> DataFrame:
    """Requests per local second, hour or day, keyed by ``(bucket, tz_offset_min)``."""
    check_bucket(by)
    bucketed = requests.select(truncate_local(F.col("local_ts"), by).alias("bucket"), "tz_offset_min")
    return hit_table(bucketed, ["bucket", "tz_offset_min"])


def unique_count(requests: DataFrame, col: str, alias: str) -> DataFrame:
    """One row: the number of distinct non-null values of ``col``."""
    return requests.agg(F.count_distinct(col).alias(alias))


def unique_ips(requests: DataFrame) -> DataFrame:
    return unique_count(requests, "ip", "unique_ips")


def unique_user_agents(requests: DataFrame) -> DataFrame:
    return unique_count(requests, "user_agent", "unique_user_agents")


def distinct_user_agents(requests: DataFrame) -> DataFrame:
    """The set of agents as a table, with ``hits`` per agent."""
    return hit_table(requests, ["user_agent"])


# Extreme instants with a deterministic offset: the instant in seconds and the offset
# are packed into one BIGINT, so plain hash-aggregated min/max find both at once
# (an aggregate over a struct would fall back to a sort-based plan).
_OFFSET_SPAN = 4096
_OFFSET_BIAS = 2048


def earliest_key(ts: Column, tz_offset_min: Column) -> Column:
    """Packed key whose minimum is the earliest instant, ties to the smallest offset."""
    return F.unix_seconds(ts) * _OFFSET_SPAN + (tz_offset_min + _OFFSET_BIAS)


def latest_key(ts: Column, tz_offset_min: Column) -> Column:
    """Packed key whose maximum is the latest instant, ties to the smallest offset."""
    return F.unix_seconds(ts) * _OFFSET_SPAN + (_OFFSET_BIAS - 1 - tz_offset_min)


def _seconds_to_ts(secs: Column) -> Column:
    return F.timestamp_seconds(secs.cast("bigint"))


def time_range_aggs(ts: str = "ts", off: str = "tz_offset_min") -> list[Column]:
    """Aggregates ``_first`` and ``_last`` (packed keys) for :func:`time_range_columns`."""
    return [
        F.min(earliest_key(F.col(ts), F.col(off))).alias("_first"),
        F.max(latest_key(F.col(ts), F.col(off))).alias("_last"),
    ]


def time_range_columns(first: str = "_first", last: str = "_last") -> dict[str, Column]:
    """``start_ts``, ``end_ts`` and their RFC 3339 texts from the packed keys."""
    f_rem = F.pmod(F.col(first), F.lit(_OFFSET_SPAN))
    l_rem = F.pmod(F.col(last), F.lit(_OFFSET_SPAN))
    start_ts = _seconds_to_ts(F.expr(f"({first} - pmod({first}, {_OFFSET_SPAN})) div {_OFFSET_SPAN}"))
    end_ts = _seconds_to_ts(F.expr(f"({last} - pmod({last}, {_OFFSET_SPAN})) div {_OFFSET_SPAN}"))
    start_off = (f_rem - _OFFSET_BIAS).cast("int")
    end_off = (F.lit(_OFFSET_BIAS - 1) - l_rem).cast("int")
    return {
        "start_ts": start_ts,
        "end_ts": end_ts,
        "start": rfc3339(instant_to_local(start_ts, start_off), start_off),
        "end": rfc3339(instant_to_local(end_ts, end_off), end_off),
    }


def time_range(requests: DataFrame) -> DataFrame:
    """One row: earliest and latest instant, each also as RFC 3339 in its own offset.

    With several requests at an extreme instant, the smallest offset is shown. With
    no request the row holds NULLs.
    """
    agg = requests.agg(*time_range_aggs())
    cols = time_range_columns()
    return agg.select(*[c.alias(name) for name, c in cols.items()])


def _order(keys: Sequence[str], desc: bool, hits: str = "hits") -> list[Column]:
    first = F.col(hits).desc() if desc else F.col(hits).asc()
    return [first, *[F.col(k).asc() for k in keys]]


def top_hits(hits: DataFrame, keys: Sequence[str], n: int = 10, desc: bool = True, by: str = "hits") -> DataFrame:
    """The N rows with most (or, ascending, fewest) ``by``; ties by keys ascending."""
    check_top(n)
    return hits.orderBy(*_order(keys, desc, by)).limit(n)


def rank_hits(top: DataFrame, keys: Sequence[str], desc: bool = True, by: str = "hits") -> DataFrame:
    """Number the rows of a (limited) top list from 1 in its order, without shared ranks.

    Meant for the output of :func:`top_hits`: the window has no partition, which is
    fine for N rows and wrong for a whole hit table.
    """
    w = Window.orderBy(*_order(keys, desc, by))
    ranked = top.withColumn("rank", F.row_number().over(w))
    return ranked.select("rank", *[c for c in top.columns])


def ranked_top(hits: DataFrame, keys: Sequence[str], n: int = 10, desc: bool = True, by: str = "hits") -> DataFrame:
    """:func:`top_hits` followed by :func:`rank_hits`."""
    return rank_hits(top_hits(hits, keys, n, desc, by), keys, desc, by)


def weighted_top_keys(df: DataFrame, keys: Sequence[str], weight: str, n: int = 10, desc: bool = True) -> DataFrame:
    """Sum ``weight`` per key and keep the N largest (or smallest) totals, ranked."""
    check_top(n)
    totals = df.groupBy(*keys).agg(F.sum(weight).cast("bigint").alias("weight"))
    return ranked_top(totals, keys, n, desc, by="weight")


def top_ips(requests: DataFrame, n: int = 10, desc: bool = True) -> DataFrame:
    """``(rank, ip, hits)`` of the N busiest (or quietest) client addresses."""
    return ranked_top(hits_by_ip(requests), ["ip"], n, desc)


def top_status_codes(requests: DataFrame, n: int = 10, desc: bool = True) -> DataFrame:
    return ranked_top(hits_by_status(requests), ["status"], n, desc)


def top_dates(requests: DataFrame, by: str = "none", n: int = 10, desc: bool = True) -> DataFrame:
    """``(rank, bucket, tz_offset_min, hits)`` of the N busiest (or quietest) buckets."""
    return ranked_top(hits_by_time(requests, by), ["bucket", "tz_offset_min"], n, desc)


def top_per_group(hits: DataFrame, group: Sequence[str], keys: Sequence[str], n: int, desc: bool = True,
                  by: str = "hits") -> DataFrame:
    """The N best keys within each group, ranked from 1 per group.

    A window partitioned by the group; each group's hit table is already aggregated
    (one row per key), so a group holds at most its number of distinct keys.
    """
    check_top(n)
    w = Window.partitionBy(*group).orderBy(*_order(keys, desc, by))
    return hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
