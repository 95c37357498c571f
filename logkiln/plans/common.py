"""Shared steps of the table-level jobs: read lines, parse, deduplicate.

Redelivered copies of a line are identical in every column, so two rows with the
same ``(file_id, line_no)`` also parse to the same values. Jobs therefore parse
first (a narrow, per-row step), keep only the columns they need, including the line
key, and drop whole-row duplicates of those narrow rows (a hash aggregation); the
shuffle then carries a few small columns instead of the raw text, which can be
kilobytes per line.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.parse import parse_access_log, valid_requests
from ..sources.lines import access_lines, distinct_lines, log_files

LINE_KEY = ["file_id", "line_no"]


def source_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line table, ready to parse: jobs parse first and shuffle only the narrow columns they keep."""
    return access_lines(spark, tables_dir)


def parsed_lines(spark: SparkSession, tables_dir: str, unquote: bool = False) -> DataFrame:
    """Stored rows parsed: keys, ``ingest_ts``, ``line``, fields, ``error`` (copies may remain)."""
    return parse_access_log(source_lines(spark, tables_dir), unquote=unquote)


def distinct_parsed(spark: SparkSession, tables_dir: str, columns: Sequence[str], unquote: bool = False) -> DataFrame:
    """One row per line key with the chosen parsed columns (``error`` may be among them)."""
    parsed = parsed_lines(spark, tables_dir, unquote)
    return parsed.select(*LINE_KEY, *columns).distinct()


def requests(spark: SparkSession, tables_dir: str, columns: Sequence[str], unquote: bool = False) -> DataFrame:
    """Valid requests, one per line key, with the chosen request columns."""
    parsed = parsed_lines(spark, tables_dir, unquote)
    valid = parsed.where(F.col("error").isNull())
    return valid.select(*LINE_KEY, *columns).distinct()


def whole_requests(spark: SparkSession, tables_dir: str, columns: Sequence[str], unquote: bool = False) -> DataFrame:
    """As :func:`requests`, for jobs that keep nearly all columns: these are wider than the line, so copies go before the parse."""
    lines = distinct_lines(source_lines(spark, tables_dir).select(*LINE_KEY, "value"))
    return valid_requests(parse_access_log(lines, unquote=unquote)).select(*LINE_KEY, *columns)


def valid_rows(spark: SparkSession, tables_dir: str, columns: Sequence[str], unquote: bool = False) -> DataFrame:
    """Valid parsed rows, copies not removed, for answers that copies cannot change.

    Distinct counts, minima and maxima are the same with or without redelivered
    copies, so on large tables these jobs skip the deduplication shuffle.
    """
    parsed = parsed_lines(spark, tables_dir, unquote)
    return parsed.where(F.col("error").isNull()).select(*columns)


def with_host(df: DataFrame, spark: SparkSession, tables_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Add ``host`` (and ``extra`` inventory columns) from log_files; NULL for unknown files.

    The inventory has one row per rotated file (a host-day), so it is small next to
    the lines; Spark broadcasts it when its measured size is under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    files = log_files(spark, tables_dir).select("file_id", "host", *extra)
    return df.join(files, "file_id", "left")
