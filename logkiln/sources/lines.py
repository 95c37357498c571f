"""Reading log lines: the collector's line table and plain text logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCESS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

LOG_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("rotated_at", T.TimestampType()),
        T.StructField("gzip", T.BooleanType()),
    ]
)

HITS = T.ArrayType(T.StructType([T.StructField("hits", T.LongType()), T.StructField("key", T.StringType())]))
CODE_HITS = T.ArrayType(T.StructType([T.StructField("hits", T.LongType()), T.StructField("key", T.IntegerType())]))

ROLLUPS_SCHEMA = T.StructType(
    [
        T.StructField("rollup_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("total_requests", T.LongType()),
        T.StructField("parse_errors", T.LongType()),
        T.StructField("time_start", T.StringType()),
        T.StructField("time_end", T.StringType()),
        T.StructField("ips", HITS),
        T.StructField("codes", CODE_HITS),
        T.StructField("dates", HITS),
        T.StructField("user_agents", T.ArrayType(T.StringType())),
        T.StructField("stored_at", T.TimestampType()),
    ]
)

CLIENT_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

TRAFFIC_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("profile", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("choice", T.StringType()),
        T.StructField("weight", T.LongType()),
    ]
)

SCHEMAS = {
    "access_lines": ACCESS_LINES_SCHEMA,
    "log_files": LOG_FILES_SCHEMA,
    "rollups": ROLLUPS_SCHEMA,
    "client_labels": CLIENT_LABELS_SCHEMA,
    "traffic_profiles": TRAFFIC_PROFILES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a folder of Parquet tables, with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collector's line table ``(file_id, line_no, value, ingest_ts)``."""
    return read_table(spark, tables_dir, "access_lines")


def log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_files")


def dealt_by_key(lines: DataFrame) -> DataFrame:
    """``lines`` with all copies of a line in one partition, before anything is grouped.

    Whole lines are long, and nearly all of them differ, so grouping them where they are
    read would only keep a whole input split in memory. The session's number of shuffle
    partitions is asked for, since Spark merges partitions whose number it chose itself.
    """
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(parts, "file_id", "line_no")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line key. Redelivered copies are identical in every column, so
    dropping whole-row duplicates keeps exactly one row per key.

    Whole-row ``distinct`` plans as a hash aggregation with no buffers, where
    ``dropDuplicates`` on the key would keep the first value of every other column
    and fall back to a sort-based aggregate. It is a shuffle; callers that need only
    a few parsed columns should parse and project first and deduplicate those.
    """
    return dealt_by_key(lines).distinct()


def scan_log_lines(spark: SparkSession, paths) -> DataFrame:
    """Read plain text logs as one row per line (``value``), split on ``\\n`` only.

    Directories and globs are accepted; a last line without a newline counts, and a
    missing path is an error, as with any Spark file source.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.option("lineSep", "\n").text(list(paths))
