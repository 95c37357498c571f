"""Batch ingest of raw lines into a typed request table plus a quarantine of rejected lines.

Layout of an ingest target folder::

    <target>/kind=request/log_date=2025-03-03/part-...   typed requests
    <target>/kind=rejected/log_date=__HIVE_DEFAULT_PARTITION__/part-...   rejected lines

Both outputs come from one parse and one write (partitioned by ``kind`` and
``log_date``), so the raw lines are read, deduplicated and parsed once. Readers
select their half with a partition filter, which Spark prunes at planning time.

A batch ingest writes a new version folder of the target each time; a rerun over
the same input writes the same content as the new current version.

Incremental ingest (``IncrementalIngest``) processes the input in runs. Each attempt
at a run writes only lines whose key is not yet in a recorded run, into its own
folder ``<target>/run=<id>/attempt=<uuid>/``, and then records the run id and that
folder in a ledger. An attempt stopped before recording is never read and the run
is simply attempted again; a recorded run is never redone. The ledger and the data
together are the record of which lines are done, so no line is lost or written
twice, and no earlier output is ever deleted. Each attempt also notes the input files
that it read, under ``_inputs``, so that later runs leave them out.
"""

from __future__ import annotations

import uuid
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.logtime import utc_day
from ..operators.parse import REQUEST_COLUMNS, parse_access_log
from ..session import hadoop_path, job_dir, new_version
from ..sources.lines import ACCESS_LINES_SCHEMA, access_lines, distinct_lines, log_files, table_path
from .common import LINE_KEY

REQUEST_TABLE_COLUMNS = ["file_id", "line_no", "host", "log_date", *REQUEST_COLUMNS]
QUARANTINE_COLUMNS = ["file_id", "line_no", "line", "error"]


INGEST_SCHEMA = """file_id BIGINT, line_no BIGINT, host STRING, ip STRING, user STRING, ts TIMESTAMP,
    local_ts TIMESTAMP_NTZ, tz_offset_min INT, method STRING, uri STRING, protocol STRING, status INT,
    resp_bytes BIGINT, referrer STRING, user_agent STRING, line STRING, error STRING, kind STRING, log_date DATE"""


def ingest_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct lines parsed, with ``host``, ``log_date`` and ``kind`` (request or rejected)."""
    parsed = parse_access_log(distinct_lines(lines.select(*LINE_KEY, "value")))
    hosted = parsed.join(files.select("file_id", "host"), "file_id", "left")
    return hosted.select(
        *LINE_KEY, "host", utc_day(F.col("ts")).alias("log_date"), *REQUEST_COLUMNS, "line", "error",
        F.when(F.col("error").isNull(), F.lit("request")).otherwise(F.lit("rejected")).alias("kind"),
    )


def write_ingest(rows: DataFrame, target: str) -> None:
    """Write ingest rows into the new folder ``target``, partitioned by kind and day.

    Rows of one day meet first, and Spark splits large days and joins small ones, so the
    number of files follows the size of the data and not the number of tasks.
    """
    rows.hint("rebalance", F.col("kind"), F.col("log_date")).write.mode("errorifexists").partitionBy("kind", "log_date").parquet(target)


def read_ingest(spark: SparkSession, base: str, *paths: str) -> DataFrame:
    """Ingest rows of some folders below ``base``, with the declared schema even if none holds a row."""
    return spark.read.schema(INGEST_SCHEMA).option("basePath", base).parquet(*paths)


def read_requests(spark: SparkSession, target: str) -> DataFrame:
    df = read_ingest(spark, target, target)
    return df.where(F.col("kind") == "request").select(*REQUEST_TABLE_COLUMNS)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    df = read_ingest(spark, target, target)
    return df.where(F.col("kind") == "rejected").select(*QUARANTINE_COLUMNS)


def ingest_access_logs(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load distinct lines into the request table and quarantine; returns the request table.

    Input is read with its declared schema. Each run writes a new version folder
    under ``target`` (or the job folder), which becomes the current tables.
    """
    path = new_version(target or job_dir(spark, "ingest", tables_dir))
    rows = ingest_rows(access_lines(spark, tables_dir), log_files(spark, tables_dir))
    write_ingest(rows, path)
    return read_requests(spark, path)


class IncrementalIngest:
    """Scheduled, resumable ingest into ``target`` (see the module docstring)."""

    def __init__(self, spark: SparkSession, target: str, files: DataFrame):
        self.spark = spark
        self.target = target.rstrip("/")
        self.files = files
        self.ledger = f"{self.target}/_recorded_runs"

    def _ledger_rows(self) -> list:
        if not self._exists(self.ledger):
            return []
        # One small row per recorded run: the ledger grows with the schedule, not the data.
        return self.spark.read.schema("run STRING, path STRING, has_data BOOLEAN").json(self.ledger).collect()

    def committed_runs(self) -> list[str]:
        return sorted({r["run"] for r in self._ledger_rows()})

    def _fs(self, path: str):
        return hadoop_path(self.spark, path)

    def _exists(self, path: str) -> bool:
        hpath, fs = self._fs(path)
        return fs.exists(hpath)

    def _has_data(self, path: str) -> bool:
        hpath, fs = self._fs(f"{path}/kind=*/log_date=*/*.parquet")
        found = fs.globStatus(hpath)
        return found is not None and len(found) > 0

    def _data(self, runs: Iterable[str]) -> DataFrame | None:
        wanted = set(runs)
        paths = sorted({r["path"] for r in self._ledger_rows() if r["has_data"] and r["run"] in wanted})
        if not paths:
            return None
        return read_ingest(self.spark, self.target, *paths)

    def done_keys(self, exclude: str | None = None) -> DataFrame | None:
        runs = [r for r in self.committed_runs() if r != exclude]
        data = self._data(runs)
        return None if data is None else data.select(*LINE_KEY)

    def new_inputs(self, path: str) -> DataFrame:
        """The files at ``path`` that no recorded run has read as they are now: ``(path, modificationTime, length)``."""
        listed = self.spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")
        noted = [place for place in (f"{r['path']}/_inputs" for r in self._ledger_rows()) if self._exists(place)]
        return listed.join(self.spark.read.schema(listed.schema).parquet(*noted), listed.columns, "left_anti") if noted else listed

    def run(self, run_id: str, lines: DataFrame, stop_before_commit: bool = False, inputs: DataFrame | None = None) -> bool:
        """Process the lines of ``lines`` not yet ingested as run ``run_id``; True if any were new.

        ``inputs`` are the :meth:`new_inputs` that hold the lines, for later runs to leave out.

        ``stop_before_commit`` leaves the run's data written but unrecorded, as a job
        killed at that point would; the next call with the same id redoes it.
        """
        if run_id in self.committed_runs():
            return False
        new = distinct_lines(lines.select(*LINE_KEY, "value"))
        done = self.done_keys(exclude=run_id)
        if done is not None:
            # Copies of a line come from the same file: only earlier keys of this run's
            # files can match, so history is first cut to those files (a semi-join on a
            # list of one run's files) before the anti-join on the full key.
            files = new.select("file_id").distinct()
            done = done.join(files, "file_id", "left_semi")
            new = new.join(done, LINE_KEY, "left_anti")
        rows = ingest_rows(new, self.files)
        path = f"{self.target}/run={run_id}/attempt={uuid.uuid4().hex[:12]}"
        write_ingest(rows, path)
        if inputs is not None:
            inputs.write.parquet(f"{path}/_inputs")
        has_data = self._has_data(path)
        if stop_before_commit:
            return has_data
        record = self.spark.createDataFrame([(run_id, path, has_data)], "run STRING, path STRING, has_data BOOLEAN")
        record.coalesce(1).write.mode("append").json(self.ledger)
        return has_data

    def requests(self) -> DataFrame:
        data = self._data(self.committed_runs())
        if data is None:
            return self.spark.createDataFrame([], _request_schema())
        return data.where(F.col("kind") == "request").select(*REQUEST_TABLE_COLUMNS)

    def quarantine(self) -> DataFrame:
        data = self._data(self.committed_runs())
        if data is None:
            return self.spark.createDataFrame([], "file_id BIGINT, line_no BIGINT, line STRING, error STRING")
        return data.where(F.col("kind") == "rejected").select(*QUARANTINE_COLUMNS)


def _request_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType()),
         T.StructField("host", T.StringType()), T.StructField("log_date", T.DateType()),
         T.StructField("ip", T.StringType()), T.StructField("user", T.StringType()),
         T.StructField("ts", T.TimestampType()), T.StructField("local_ts", T.TimestampNTZType()),
         T.StructField("tz_offset_min", T.IntegerType()), T.StructField("method", T.StringType()),
         T.StructField("uri", T.StringType()), T.StructField("protocol", T.StringType()),
         T.StructField("status", T.IntegerType()), T.StructField("resp_bytes", T.LongType()),
         T.StructField("referrer", T.StringType()), T.StructField("user_agent", T.StringType())]
    )


def arrival_runs(lines: DataFrame) -> list[str]:
    """Run ids of a daily schedule: one per UTC arrival day, then ``archive`` for lines without one.

    The distinct arrival days are few (one per day of collection), so they are
    collected to schedule the runs.
    """
    days = lines.select(utc_day(F.col("ingest_ts")).alias("d")).where(F.col("d").isNotNull()).distinct()
    return [r["d"].isoformat() for r in days.orderBy("d").collect()] + ["archive"]


def lines_of_run(lines: DataFrame, run_id: str) -> DataFrame:
    if run_id == "archive":
        return lines.where(F.col("ingest_ts").isNull())
    return lines.where(utc_day(F.col("ingest_ts")) == F.lit(run_id).cast("date"))


def ingest_incremental(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the lines that no recorded run has taken yet, whenever they arrived.

    Only files that are new or have changed are read. Which of their lines are done is
    decided by line key alone, so lines that arrive late for a day, or from an archive,
    are taken by the next run. A run stopped before it was recorded left nothing behind
    that counts, and the next run takes its lines too.
    """
    target = target or job_dir(spark, "ingest_incremental", tables_dir)
    job = IncrementalIngest(spark, target, log_files(spark, tables_dir))
    inputs = job.new_inputs(table_path(tables_dir, "access_lines"))
    paths = [r["path"] for r in inputs.select("path").collect()]  # names of the files of one run
    if paths:
        lines = spark.read.schema(ACCESS_LINES_SCHEMA).parquet(*paths)
        job.run(f"{len(job.committed_runs()) + 1:08d}-{uuid.uuid4().hex[:8]}", lines, inputs=inputs)
    return job.requests()
