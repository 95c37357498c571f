"""Streams that follow single visitors: their visits, and whether they got past errors.

Lines may arrive in any order and any time late, so what was handed out may have to be
corrected. Each micro-batch adds a folder with the rows that it changed and never
rewrites the others; readers put the newest state together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.parse import parse_access_log, valid_requests
from ..plans.clients import bucket_of, visits_of_buckets
from ..plans.common import LINE_KEY
from ..session import checkpointed, job_dir
from ..sources.lines import table_path
from .jobs import batch_folder, before_batch
from .lines import distinct_line_stream, drain, line_stream, use_rocksdb

CLIENT = ["ip", "user_agent"]
BUCKETS = "ip STRING, user_agent STRING, bucket BIGINT, uri STRING, first BIGINT, last BIGINT, n BIGINT"
VISITS = """ip STRING, user_agent STRING, session_start TIMESTAMP, session_end TIMESTAMP, requests BIGINT,
    distinct_uris BIGINT, batch_id BIGINT"""


def _written(spark: SparkSession, path: str, schema: str, batch_id: int = 2**62) -> DataFrame:
    """The rows of all completed micro-batches below ``batch_id``."""
    folders = before_batch(spark, path, batch_id)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


# Visits ---------------------------------------------------------------------------------------

def visited_pages(lines: DataFrame) -> DataFrame:
    """Valid requests of a line stream, each once. Copies are equal, so they go after the parse, when less is left to shuffle."""
    return distinct_line_stream(valid_requests(parse_access_log(lines, unquote=True)).select(*LINE_KEY, *CLIENT, "ts", "uri"))


def run_client_sessions(spark: SparkSession, source: str, target: str, checkpoint: str, gap_s: int = 1800,
                        max_files_per_trigger: int | None = None) -> None:
    """Keep the visits of all clients current.

    ``<target>/buckets`` has the requests with their client, minute and URI. A late line can
    join two visits, so each batch works out the visits of the clients in it anew, from
    those rows, and writes them to ``<target>/visits``.
    """
    use_rocksdb(spark)
    valid = visited_pages(line_stream(spark, source, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        own = batch_folder(f"{target}/buckets", batch_id)
        second = F.unix_seconds("ts")
        # few requests share client, minute and URI, so a shuffle to sum them up would not pay
        batch.select(*CLIENT, bucket_of(second, gap_s).alias("bucket"), "uri", second.alias("first"), second.alias("last"), F.lit(1).cast("bigint").alias("n")).write.parquet(own)
        new = session.read.schema(BUCKETS).parquet(own)
        earlier = _written(session, f"{target}/buckets", BUCKETS, batch_id)
        known = new.unionByName(checkpointed(earlier.join(new.select(*CLIENT).distinct(), CLIENT, "left_semi")))  # read twice
        visits = visits_of_buckets(known, CLIENT, gap_s)
        visits.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(batch_folder(f"{target}/visits", batch_id))

    drain(valid.writeStream.outputMode("append").foreachBatch(write), checkpoint)


def current_visits(spark: SparkSession, target: str, gap_s: int = 1800) -> DataFrame:
    """All visits as they stand; ``open`` ones could still go on at the time of the latest request."""
    written = _written(spark, f"{target}/visits", VISITS)
    newest = written.groupBy(*CLIENT).agg(F.max("batch_id").alias("batch_id"))
    visits = written.join(newest, [*CLIENT, "batch_id"]).drop("batch_id")
    now = written.agg(F.max(F.unix_seconds("session_end"))).scalar()
    return visits.withColumn("open", F.unix_seconds("session_end") >= now - gap_s)


def stream_client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each (address, full agent) from the line stream, and whether they are still open."""
    base = job_dir(spark, "stream_client_sessions", tables_dir, fresh=True)
    run_client_sessions(spark, table_path(tables_dir, "access_lines"), f"{base}/table", f"{base}/checkpoint")
    return current_visits(spark, f"{base}/table")


# Retries --------------------------------------------------------------------------------------

REQUEST = ["ip", "method", "uri"]
OUTCOMES = "file_id BIGINT, line_no BIGINT, ip STRING, method STRING, uri STRING, ts TIMESTAMP, status INT"
ERROR = ["file_id", "line_no", "ip", "uri", "ts", "status"]
RETRIED = "file_id BIGINT, line_no BIGINT, ip STRING, uri STRING, ts TIMESTAMP, status INT, recovered_at TIMESTAMP"


def next_success(outcomes: DataFrame, within_s: int) -> DataFrame:
    """Each server error with the first success of the same request in the ``within_s`` seconds after it.

    Time is cut into parts of that length, and successes also count for the part before
    theirs, so no task has to sort all requests of a busy client.
    """
    second = F.unix_seconds("ts")
    part = F.floor(second / within_s)
    errors = outcomes.where("status >= 500").select(*ERROR, "method", part.alias("part"), second.alias("second"), F.lit(None).cast("bigint").alias("success"))
    successes = outcomes.where("status < 400").select(*REQUEST, F.explode(F.array(part - 1, part)).alias("part"), second.alias("second"), second.alias("success")).distinct()
    later = Window.partitionBy(*REQUEST, "part").orderBy(F.col("second").desc()).rangeBetween(Window.unboundedPreceding, -1)
    both = errors.unionByName(successes, allowMissingColumns=True).withColumn("success", F.min("success").over(later))
    in_time = F.when(F.col("success") - F.col("second") <= within_s, F.timestamp_seconds("success"))
    return both.where("status is not null").select(*ERROR, in_time.alias("recovered_at"))


def errors_and_successes(lines: DataFrame) -> DataFrame:
    """Requests of a line stream that failed at the server or succeeded, each once; copies go after the parse."""
    status = F.col("status")
    ended = valid_requests(parse_access_log(lines)).where(status.between(200, 399) | status.between(500, 599))
    return distinct_line_stream(ended.select(*LINE_KEY, *REQUEST, "ts", "status"))


def run_error_retries(spark: SparkSession, source: str, target: str, checkpoint: str, within_s: int = 1800,
                      max_files_per_trigger: int | None = None) -> None:
    """Match server errors with the client's successful retries, whichever of them arrives first.

    ``<target>/outcomes`` has all errors and successes. A batch reads back only those near
    its own times, and writes the errors among them with the retries known by then to
    ``<target>/errors``. Further lines can only make the first retry earlier.
    """
    use_rocksdb(spark)
    ended = errors_and_successes(line_stream(spark, source, max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        own = batch_folder(f"{target}/outcomes", batch_id)
        batch.write.parquet(own)
        new = session.read.schema(OUTCOMES).parquet(own)
        first, last = new.agg(F.min(F.unix_seconds("ts")), F.max(F.unix_seconds("ts"))).first()
        in_reach = F.col("ts").between(F.timestamp_seconds(F.lit(first) - within_s), F.timestamp_seconds(F.lit(last) + within_s))
        near = _written(session, f"{target}/outcomes", OUTCOMES, batch_id).where(in_reach)
        known = new.unionByName(near.join(new.select(*REQUEST).distinct(), REQUEST, "left_semi"))
        next_success(known, within_s).write.parquet(batch_folder(f"{target}/errors", batch_id))

    drain(ended.writeStream.outputMode("append").foreachBatch(write), checkpoint)


def retried_errors(spark: SparkSession, target: str) -> DataFrame:
    """Each server error once, with the time of the first successful retry; NULL if there is none so far."""
    return _written(spark, f"{target}/errors", RETRIED).groupBy(*ERROR).agg(F.min("recovered_at").alias("recovered_at"))


def stream_error_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server errors from the line stream, and when the client got past them by trying again within half an hour."""
    base = job_dir(spark, "stream_error_retries", tables_dir, fresh=True)
    run_error_retries(spark, table_path(tables_dir, "access_lines"), f"{base}/table", f"{base}/checkpoint")
    return retried_errors(spark, f"{base}/table")
