"""Collector and fleet audits: deliveries, late lines, file inventory, offsets, host traffic.

Every job that needs a line's host joins the file inventory (one row per log file)
after reducing the lines to the needed narrow columns; joins on a file id never see
the hot client key, so they cannot be skewed by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.logtime import utc_day
from ..sources.lines import access_lines, log_files
from .common import LINE_KEY, parsed_lines


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that received repeated lines: all rows, distinct lines and extra copies."""
    per_line = access_lines(spark, tables_dir).groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("file_id").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_lines")
    )
    return per_file.withColumn("extra_copies", F.col("rows") - F.col("distinct_lines")).where(
        F.col("extra_copies") >= 1
    )


def log_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File ids present in only one of inventory and lines: empty files and unknown files."""
    per_file = access_lines(spark, tables_dir).select(*LINE_KEY).distinct().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    files = log_files(spark, tables_dir).select("file_id", "host", "path")
    empty = files.join(per_file, "file_id", "left_anti").select(
        "file_id", F.lit("empty_file").alias("kind"), "host", "path", F.lit(0).cast("bigint").alias("lines")
    )
    unknown = per_file.join(files, "file_id", "left_anti").select(
        "file_id", F.lit("unknown_file").alias("kind"), F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("string").alias("path"), "lines",
    )
    return empty.unionByName(unknown)


def late_arrivals(spark: SparkSession, tables_dir: str, threshold_s: int = 3600) -> DataFrame:
    """Per (host, UTC day of log time): lines delivered more than an hour late, and the worst delay."""
    parsed = parsed_lines(spark, tables_dir).where(F.col("error").isNull() & F.col("ingest_ts").isNotNull())
    delays = parsed.select(
        *LINE_KEY, "ts", (F.unix_seconds("ingest_ts") - F.unix_seconds("ts")).alias("delay")
    ).where(F.col("delay") > threshold_s).distinct()
    per_file_day = delays.groupBy("file_id", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("late_lines"), F.max("delay").alias("max_delay_s")
    )
    hosted = per_file_day.join(log_files(spark, tables_dir).select("file_id", "host"), "file_id", "left")
    return hosted.groupBy("host", "day").agg(
        F.sum("late_lines").cast("bigint").alias("late_lines"), F.max("max_delay_s").cast("bigint").alias("max_delay_s")
    )


def offset_changes_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (host, written UTC offset): first and last instant written with it, and requests."""
    reqs = parsed_lines(spark, tables_dir).where(F.col("error").isNull()).select(
        *LINE_KEY, "ts", "tz_offset_min").distinct()
    per_file = reqs.groupBy("file_id", "tz_offset_min").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("hits")
    )
    hosted = per_file.join(log_files(spark, tables_dir).select("file_id", "host"), "file_id", "left")
    return hosted.groupBy("host", "tz_offset_min").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("hits").cast("bigint").alias("hits"),
    )


def requests_per_host_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (host, UTC day): requests, rejected lines, response bytes and distinct clients.

    Valid lines count on the UTC day of their time; rejected lines on the UTC day
    their file was opened (NULL when the file is unknown).
    """
    narrow = parsed_lines(spark, tables_dir).select(*LINE_KEY, "error", "ts", "ip", "resp_bytes").distinct()
    files = log_files(spark, tables_dir).select("file_id", "host", utc_day(F.col("opened_at")).alias("_opened"))
    hosted = narrow.join(files, "file_id", "left")
    valid = F.col("error").isNull()
    day = F.when(valid, utc_day(F.col("ts"))).otherwise(F.col("_opened"))
    return hosted.groupBy("host", day.alias("day")).agg(
        F.count(F.when(valid, 1)).alias("requests"),
        F.count("error").alias("parse_errors"),
        F.coalesce(F.sum(F.when(valid, F.col("resp_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_distinct(F.when(valid, F.col("ip"))).alias("unique_ips"),
    )
