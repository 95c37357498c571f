"""The traffic report jobs: over text logs, over the line table, per file and per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.logtime import utc_day
from ..operators import hits as H
from ..operators.parse import parse_access_log
from ..operators.report import CODE_LIST, HIT_LIST, REPORT_SCHEMA, build_report, report_inputs
from ..session import checkpointed, current_version, hadoop_path, job_dir, new_version
from ..sources.lines import log_files, scan_log_lines
from ..sources.sinks import replace_file, write_json
from .common import LINE_KEY, source_lines


DAILY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("totalRequests", T.LongType()),
        T.StructField("uniqueIps", T.LongType()),
        T.StructField("uniqueUserAgents", T.LongType()),
        T.StructField("ips", HIT_LIST),
        T.StructField("codes", CODE_LIST),
        T.StructField("timeRange", REPORT_SCHEMA["timeRange"].dataType),
        T.StructField("day", T.DateType()),
    ]
)


def _check(top: int, dates_by: str) -> None:
    H.check_top(top)
    H.check_bucket(dates_by)


def analyze(spark: SparkSession, paths, top: int = 10, desc: bool = True, dates_by: str = "none",
            unquote: bool = False) -> DataFrame:
    """The report over plain text logs (files, folders or globs), each line counted once.

    Parameters are checked before any input is touched: ``top`` must be positive and
    ``dates_by`` one of ``none``, ``hour`` or ``day``.
    """
    _check(top, dates_by)
    parsed = parse_access_log(scan_log_lines(spark, paths), unquote=unquote)
    return build_report(report_inputs(parsed, dates_by), top, desc)


def analyze_lines(lines: DataFrame, top: int = 10, desc: bool = True, dates_by: str = "none",
                  unquote: bool = False) -> DataFrame:
    """The report over a line table with ``file_id``, ``line_no`` and ``value``.

    Redelivered copies count once: the narrow report inputs are deduplicated on the
    line key before the single counting pass.
    """
    _check(top, dates_by)
    parsed = parse_access_log(lines.select(*LINE_KEY, "value"), unquote=unquote)
    narrow = report_inputs(parsed, dates_by, keep=LINE_KEY)
    return build_report(narrow.distinct().drop(*LINE_KEY), top, desc)


def save_report(report: DataFrame, place: str) -> None:
    """Save a one-row report as the JSON file ``place``, in the stead of any earlier one. Null fields are written too."""
    replace_file(report, place, write_json)


def saved_report(spark: SparkSession, place: str) -> DataFrame:
    """The report that was last saved at ``place``."""
    path, fs = hadoop_path(spark, place)
    if not fs.exists(path):
        raise FileNotFoundError(f"no report is saved at {place}")
    return spark.read.schema(REPORT_SCHEMA).json(place)


def write_report_json(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """Save the report of :func:`analyze_report` over the one saved before and read it back."""
    place = place or f"{job_dir(spark, 'report', tables_dir)}/report.json"
    save_report(analyze_lines(source_lines(spark, tables_dir)), place)
    return saved_report(spark, place)


def analyze_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10, descending, exact seconds; saves the report as JSON and returns it."""
    return write_report_json(spark, tables_dir, f"{job_dir(spark, 'analyze_report', tables_dir)}/report.json")


def analyze_report_hourly_asc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 quietest addresses, codes and local hours; saves the report as JSON and returns it."""
    report = analyze_lines(source_lines(spark, tables_dir), top=10, desc=False, dates_by="hour")
    place = f"{job_dir(spark, 'analyze_report_hourly_asc', tables_dir)}/report.json"
    save_report(report, place)
    return saved_report(spark, place)


def report_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's counters for every inventoried log file, files without lines included."""
    parsed = parse_access_log(source_lines(spark, tables_dir).select(*LINE_KEY, "value"))
    narrow = parsed.select(*LINE_KEY, "error", "ip", "user_agent", "ts", "tz_offset_min").distinct()
    # Counters and the busiest address both read these rows: write them once.
    narrow = checkpointed(narrow)
    valid = F.col("error").isNull()
    counters = narrow.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, 1)).alias("requests"),
        F.count("error").alias("parse_errors"),
        F.count_distinct("ip").alias("unique_ips"),
        F.count_distinct("user_agent").alias("unique_user_agents"),
        *H.time_range_aggs(),
    )
    tr = H.time_range_columns()
    counters = counters.select(
        "file_id", "lines", "requests", "parse_errors", "unique_ips", "unique_user_agents",
        tr["start"].alias("start"), tr["end"].alias("end"),
    )
    per_ip = narrow.where(valid).groupBy("file_id", "ip").agg(F.count(F.lit(1)).alias("hits"))
    busiest = H.top_per_group(per_ip, ["file_id"], ["ip"], 1).select(
        "file_id", F.col("ip").alias("top_ip"), F.col("hits").alias("top_ip_hits")
    )
    files = log_files(spark, tables_dir).select("file_id", "host", "path")
    out = files.join(counters, "file_id", "left").join(busiest, "file_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_id", "host", "path",
        *[F.coalesce(c, zero).alias(c) for c in ["lines", "requests", "parse_errors", "unique_ips",
                                                   "unique_user_agents"]],
        "start", "end", "top_ip", "top_ip_hits",
    )


def daily_reports(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """One report per UTC day with a valid request, written as JSON into a folder partitioned by day.

    Each run writes a new version of the folder: this run's days, plus the days of
    the current version that this run does not cover, so a rerun replaces exactly
    the days it produces and keeps the others. Only this run's days are returned.
    """
    H.check_top(top)
    parsed = parse_access_log(source_lines(spark, tables_dir).select(*LINE_KEY, "value"))
    reqs = (
        parsed.where(F.col("error").isNull())
        .select(*LINE_KEY, "ip", "status", "user_agent", "ts", "tz_offset_min")
        .distinct()
        .withColumn("day", utc_day(F.col("ts")))
    )
    # The counters and both lists read these rows: write them once.
    reqs = checkpointed(reqs)
    tr = H.time_range_columns()
    counters = reqs.groupBy("day").agg(
        F.count(F.lit(1)).alias("totalRequests"),
        F.count_distinct("ip").alias("uniqueIps"),
        F.count_distinct("user_agent").alias("uniqueUserAgents"),
        *H.time_range_aggs(),
    ).select(
        "day", "totalRequests", "uniqueIps", "uniqueUserAgents",
        F.struct(tr["start"].alias("start"), tr["end"].alias("end")).alias("timeRange"),
    )

    def day_list(key: str, out: str) -> DataFrame:
        per = reqs.groupBy("day", key).agg(F.count(F.lit(1)).alias("hits"))
        best = H.top_per_group(per, ["day"], [key], top)
        return best.groupBy("day").agg(
            F.sort_array(F.collect_list(F.struct("rank", "hits", F.col(key).alias("key")))).alias("_l")
        ).select("day", F.transform("_l", lambda e: F.struct(e["hits"].alias("hits"), e["key"].alias("key"))).alias(out))

    out = counters.join(day_list("ip", "ips"), "day").join(day_list("status", "codes"), "day")
    out = out.select("day", "totalRequests", "uniqueIps", "uniqueUserAgents", "ips", "codes", "timeRange")
    covered = reqs.select("day").distinct()
    base = job_dir(spark, "daily_reports", tables_dir)
    previous = current_version(spark, base)
    if previous is not None:
        kept = spark.read.schema(DAILY_REPORT_SCHEMA).json(previous).select(*out.columns)
        out = out.unionByName(kept.join(covered, "day", "left_anti"))
    path = new_version(base)
    write_json(out, path, partition_by=["day"])
    written = spark.read.schema(DAILY_REPORT_SCHEMA).json(path).select(*out.columns)
    return written.join(covered, "day", "left_semi")
