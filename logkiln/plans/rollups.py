"""Rollup jobs: merge stored reports, upsert fresh per-day reports, report all history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rollups as R
from ..operators.parse import parse_access_log
from ..session import checkpointed, job_dir, new_version
from ..sources.lines import log_files, read_table
from .common import LINE_KEY, source_lines

MERGED_COLUMNS = ["rollups", "file_size", "total_requests", "parse_errors", "time_start", "time_end",
                  "ips", "codes", "dates", "user_agents"]


def stored_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rollups")


def merge_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored reports merged into one, each stored report counted once."""
    rows = stored_rollups(spark, tables_dir).dropDuplicates(["rollup_id"])
    return R.merge_rollup_rows(rows).select(*MERGED_COLUMNS)


def fresh_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (host, day) reports computed from the current lines."""
    parsed = parse_access_log(source_lines(spark, tables_dir).select(*LINE_KEY, "value"))
    files = log_files(spark, tables_dir).select("file_id", "host", "opened_at")
    return R.fresh_rollups(parsed, files)


def upserted_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup table after fresh per-day reports replaced stored ones (not written)."""
    return R.upsert_rollups(stored_rollups(spark, tables_dir), fresh_rollups(spark, tables_dir))


def upsert_daily_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert fresh per-day reports into the rollup table, keyed by host and day.

    The table is written (partitioned by day) as a new version in the job folder and
    read back; a rerun over the same input writes the same table as the new current
    version.
    """
    path = new_version(job_dir(spark, "rollup_table", tables_dir))
    table = upserted_rollups(spark, tables_dir)
    table.write.mode("errorifexists").partitionBy("day").parquet(path)
    return spark.read.schema(table.schema).parquet(path).select(*R.ROLLUP_COLUMNS, "fresh")


def report_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report over all history: the upserted rollup table merged into one row."""
    table = checkpointed(upserted_rollups(spark, tables_dir))
    return R.merge_rollup_rows(table).select(*MERGED_COLUMNS)


def rollup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of a host, first to last, that do not have exactly one stored report with complete lists.

    A report is unsound if the hits of its addresses, codes or hours do not add up to its
    total of requests.
    """
    unsound = F.lit(False)
    for column in ("ips", "codes", "dates"):
        hits = F.transform(F.coalesce(F.col(f"{column}.hits"), F.array()), lambda h: F.coalesce(h, F.lit(0).cast("bigint")))
        unsound |= F.aggregate(hits, F.lit(0).cast("bigint"), lambda total, h: total + h) != F.col("total_requests")
    stored = stored_rollups(spark, tables_dir).select("rollup_id", "host", "day", unsound.alias("unsound")).distinct()
    per_day = stored.groupBy("host", "day").agg(
        F.count_distinct("rollup_id").alias("reports"), F.count(F.when(F.col("unsound"), 1)).alias("unsound"))
    days = per_day.groupBy("host").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    zero = F.lit(0).cast("bigint")
    every = days.join(per_day, ["host", "day"], "left").select(
        "host", "day", F.coalesce("reports", zero).alias("reports"), F.coalesce("unsound", zero).alias("unsound"))
    return every.where("reports <> 1 or unsound <> 0")
