"""Input size and export of typed requests back to log text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ipaddr import network
from ..functions.tokens import url_path
from ..session import job_dir, new_version
from ..sources.lines import access_lines
from ..sources.sinks import write_text
from .common import LINE_KEY, whole_requests
from .synth import format_log_line


def input_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of log text read (each distinct line plus its newline), and the same in MiB."""
    narrow = access_lines(spark, tables_dir).select(*LINE_KEY, F.octet_length("value").alias("_n"))
    distinct = narrow.distinct()
    total = distinct.agg(F.coalesce(F.sum(F.col("_n") + 1), F.lit(0)).cast("bigint").alias("bytes"))
    return total.select("bytes", F.round(F.col("bytes").cast("decimal(38,0)") / F.lit(1048576), 2)
                        .cast("double").alias("mib"))


def export_lines(reqs: DataFrame) -> DataFrame:
    """Render unquoted typed requests as combined-format lines, keeping the line key."""
    return reqs.select(*LINE_KEY, format_log_line().alias("line"))


EXPORTED = ["ip", "user", "local_ts", "tz_offset_min", "method", "uri", "protocol", "status", "resp_bytes", "referrer", "user_agent"]


def _write_lines(reqs: DataFrame, place: str) -> DataFrame:
    """Write requests as log text in a new version folder under ``place``; returns the lines with their keys.

    The folder holds ``text`` (the log) and ``keyed`` (the lines with their keys).
    """
    target = new_version(place)
    export_lines(reqs).write.mode("errorifexists").parquet(f"{target}/keyed")
    keyed = reqs.sparkSession.read.parquet(f"{target}/keyed")
    write_text(keyed, f"{target}/text")
    return keyed


def export_log_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Valid requests of the unquoted parse as log lines, written as text under ``path`` or the job folder."""
    reqs = whole_requests(spark, tables_dir, EXPORTED, unquote=True)
    return _write_lines(reqs, path or job_dir(spark, "export_log_lines", tables_dir))


def anonymize_access_logs(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Like :func:`export_log_lines`, for logs that leave the house.

    Addresses are cut to their network, user names and query strings go, and so do
    rejected lines, which may hold personal data anywhere.
    """
    reqs = whole_requests(spark, tables_dir, EXPORTED, unquote=True)
    uri = url_path("uri")
    masked = reqs.withColumns({"ip": network(F.col("ip")), "user": F.lit("-"), "referrer": url_path("referrer"),
                               "uri": F.when(uri == "", "/").otherwise(uri)})
    return _write_lines(masked, path or job_dir(spark, "anonymize_access_logs", tables_dir))
