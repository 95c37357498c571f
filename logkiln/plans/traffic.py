"""Counting jobs over valid requests: totals, hit tables, distinct counts, top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import hits as H
from ..functions.logtime import utc_day, utc_floor
from ..functions.tokens import split_tokens, url_path
from .common import LINE_KEY, distinct_parsed, parsed_lines, requests, valid_rows, with_host


def total_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of valid distinct lines."""
    return H.total_requests(requests(spark, tables_dir, []))


def parse_error_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: rejected distinct lines (blank ones included) and all distinct lines."""
    return H.parse_error_count(distinct_parsed(spark, tables_dir, ["error"]))


def hits_by_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.hits_by_ip(requests(spark, tables_dir, ["ip"]))


def hits_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.hits_by_status(requests(spark, tables_dir, ["status"]))


def _hits_by_time(spark: SparkSession, tables_dir: str, by: str) -> DataFrame:
    return H.hits_by_time(requests(spark, tables_dir, ["local_ts", "tz_offset_min"]), by)


def hits_by_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hits_by_time(spark, tables_dir, "none")


def hits_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hits_by_time(spark, tables_dir, "hour")


def hits_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hits_by_time(spark, tables_dir, "day")


# Distinct counts and extremes do not change with redelivered copies: no deduplication.
def unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.unique_ips(valid_rows(spark, tables_dir, ["ip"]))


def unique_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.unique_user_agents(valid_rows(spark, tables_dir, ["user_agent"]))


def unique_user_agents_unquoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.unique_user_agents(valid_rows(spark, tables_dir, ["user_agent"], unquote=True))


def distinct_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.distinct_user_agents(requests(spark, tables_dir, ["user_agent"]))


def time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.time_range(valid_rows(spark, tables_dir, ["ts", "tz_offset_min"]))


def top_ips(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return H.top_ips(requests(spark, tables_dir, ["ip"]), n, desc=True)


def bottom_ips(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return H.top_ips(requests(spark, tables_dir, ["ip"]), n, desc=False)


def top_status_codes(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return H.top_status_codes(requests(spark, tables_dir, ["status"]), n, desc=True)


def bottom_status_codes(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return H.top_status_codes(requests(spark, tables_dir, ["status"]), n, desc=False)


def _top_dates(spark: SparkSession, tables_dir: str, by: str, n: int = 10) -> DataFrame:
    return H.top_dates(requests(spark, tables_dir, ["local_ts", "tz_offset_min"]), by, n, desc=True)


def top_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _top_dates(spark, tables_dir, "none")


def top_dates_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _top_dates(spark, tables_dir, "hour")


def top_dates_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _top_dates(spark, tables_dir, "day")


def top_ips_by_bytes(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The N addresses that received the most response bytes, with their request count."""
    reqs = requests(spark, tables_dir, ["ip", "resp_bytes"])
    per_ip = reqs.groupBy("ip").agg(
        F.sum("resp_bytes").cast("bigint").alias("bytes"), F.count(F.lit(1)).alias("hits")
    )
    return H.ranked_top(per_ip, ["ip"], n, desc=True, by="bytes").select("rank", "ip", "bytes", "hits")


def top_uris(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The N most requested URIs as written, with the count of failed (>= 400) requests."""
    reqs = requests(spark, tables_dir, ["uri", "status"])
    per_uri = reqs.groupBy("uri").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(F.col("status") >= 400, 1)).alias("failed_hits"),
    )
    return H.ranked_top(per_uri, ["uri"], n, desc=True).select("rank", "uri", "hits", "failed_hits")


def top_referrers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The N most common referrers, quotes removed, ``-`` counted as a value."""
    reqs = requests(spark, tables_dir, ["referrer"], unquote=True)
    return H.ranked_top(H.hit_table(reqs, ["referrer"]), ["referrer"], n, desc=True)


def top_user_agents(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The N most common full agents, with the number of distinct addresses using each."""
    reqs = requests(spark, tables_dir, ["ip", "user_agent"], unquote=True)
    per_agent = reqs.groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("ips")
    )
    return H.ranked_top(per_agent, ["user_agent"], n, desc=True).select("rank", "user_agent", "hits", "ips")


def top_ips_per_day(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The N busiest addresses of each UTC day, ranked within the day."""
    reqs = requests(spark, tables_dir, ["ip", "ts"])
    per_day = H.hit_table(reqs.select(utc_day(F.col("ts")).alias("day"), "ip"), ["day", "ip"])
    top = H.top_per_group(per_day, ["day"], ["ip"], n, desc=True)
    return top.select("day", "rank", "ip", "hits")


def status_class_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour: requests by status class and the error share."""
    reqs = requests(spark, tables_dir, ["ts", "status"])
    s = F.col("status")
    counts = reqs.groupBy(utc_floor(F.col("ts"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(s.between(200, 299), 1)).alias("s2xx"),
        F.count(F.when(s.between(300, 399), 1)).alias("s3xx"),
        F.count(F.when(s.between(400, 499), 1)).alias("s4xx"),
        F.count(F.when(s.between(500, 599), 1)).alias("s5xx"),
        F.count(F.when((s < 200) | (s > 599), 1)).alias("other"),
    )
    return counts.withColumn("error_share", (F.col("s4xx") + F.col("s5xx")) / F.col("hits"))


def bytes_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per status: requests and the exact sum, minimum, maximum and mean of response bytes."""
    reqs = requests(spark, tables_dir, ["status", "resp_bytes"])
    return reqs.groupBy("status").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("resp_bytes").cast("bigint").alias("total_bytes"),
        F.min("resp_bytes").alias("min_bytes"),
        F.max("resp_bytes").alias("max_bytes"),
    ).withColumn("avg_bytes", F.col("total_bytes") / F.col("hits"))


def new_ips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: active addresses and addresses seen for the first time."""
    seen = valid_rows(spark, tables_dir, ["ip", "ts"])
    days = seen.groupBy("ip").agg(F.collect_set(utc_day(F.col("ts"))).alias("days"))
    active = days.select(F.array_min("days").alias("first"), F.explode("days").alias("day"))
    return active.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_ips"), F.count(F.when(F.col("day") == F.col("first"), 1)).alias("new_ips"))


def uri_error_hotspots(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per host and UTC day, the ``n`` paths with the most server errors, query strings removed."""
    reqs = requests(spark, tables_dir, ["ts", "uri", "status"])
    # one row per file, day and path before the inventory is joined
    per_file = reqs.groupBy("file_id", utc_day(F.col("ts")).alias("day"), url_path("uri").alias("path")).agg(
        F.count(F.when(F.col("status").between(500, 599), 1)).alias("errors"), F.count(F.lit(1)).alias("hits"))
    per_host = with_host(per_file, spark, tables_dir).groupBy("host", "day", "path").agg(
        F.sum("errors").alias("errors"), F.sum("hits").alias("hits"))
    worst = Window.partitionBy("host", "day").orderBy(F.col("errors").desc(), F.col("path").asc())
    ranked = per_host.where("errors > 0").withColumn("rank", F.row_number().over(worst)).where(F.col("rank") <= n)
    return ranked.select("host", "day", "rank", "path", "errors", "hits", (F.col("errors") / F.col("hits")).alias("error_share"))


def response_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per path: timed requests and the median, 90th and 99th percentile of their seconds.

    Some hosts end a line with ``rt=`` and the seconds that the response took, after the
    agent. Each quantile is a logged time: the smallest that enough requests do not exceed.
    """
    tokens = split_tokens(F.regexp_replace("line", r"\r\z", ""))
    last = F.when(F.size(tokens) > 12, F.element_at(tokens, -1))
    seconds = F.regexp_extract(last, r"^rt=([0-9]+(?:\.[0-9]+)?)\z", 1).try_cast("double")
    marked = parsed_lines(spark, tables_dir).where(F.col("error").isNull() & F.contains("line", F.lit("rt=")))
    timed = marked.select(*LINE_KEY, url_path("uri").alias("path"), seconds.alias("s")).where("s is not null").distinct()
    # counts of equal times first, so that a busy path is a list of its times and not of its requests
    per_time = timed.groupBy("path", "s").agg(F.count(F.lit(1)).alias("n"))
    path = Window.partitionBy("path")
    ranked = per_time.select("path", "s", F.sum("n").over(path.orderBy("s")).alias("up_to"), F.sum("n").over(path).alias("requests"))
    return ranked.groupBy("path", "requests").agg(
        *[F.min(F.when(F.col("up_to") * 100 >= F.col("requests") * q, F.col("s"))).alias(f"p{q}") for q in (50, 90, 99)])
