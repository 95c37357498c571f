"""Approximate answers with bounded memory: distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.logtime import utc_day
from ..session import job_dir, new_version
from .common import LINE_KEY, parsed_lines, requests, valid_rows


def approx_unique_ips(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct canonical addresses (copies do not change it)."""
    rows = valid_rows(spark, tables_dir, ["ip"])
    return rows.agg(F.approx_count_distinct("ip", rsd).cast("bigint").alias("est_unique_ips"))


def approx_unique_ips_by_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct addresses."""
    rows = valid_rows(spark, tables_dir, ["ip", "ts"])
    return rows.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("ip", rsd).cast("bigint").alias("est_unique_ips")
    )


def approx_bytes_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of response bytes from a mergeable quantile sketch.

    ``percentile_approx`` returns input values with rank error at most n / accuracy.
    """
    reqs = requests(spark, tables_dir, ["resp_bytes"])
    q = F.percentile_approx("resp_bytes", [0.5, 0.9, 0.99], accuracy)
    return reqs.agg(q.alias("_q")).select(
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitters(df: DataFrame, col: str, share: float) -> DataFrame:
    """Keys that hold at least ``share`` of all rows, with their counts.

    Rows are counted by key before the shuffle, and the aggregation spills, so memory
    stays bounded however many keys there are.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("est_hits"))
    total = df.agg(F.count(F.lit(1)).alias("n"))
    return counts.crossJoin(total).where(F.col("est_hits") >= F.col("n") * share).select(col, "est_hits")


def approx_heavy_hitter_ips(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Addresses making at least ``share`` of valid requests, with their request counts."""
    return heavy_hitters(requests(spark, tables_dir, ["ip"]), "ip", share)


def sample_requests(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of valid requests.

    A line is kept when a hash of ``(seed, file_id, line_no)`` falls below
    ``fraction``: the choice depends only on the seed and the line key, so copies of a
    line share it and partitioning does not matter. Sampling happens before the
    deduplication shuffle, which then moves only the sampled rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    from ..operators.parse import REQUEST_COLUMNS

    unit = F.pmod(F.xxhash64(F.lit(seed), F.col("file_id"), F.col("line_no")), F.lit(1 << 53)) / float(1 << 53)
    parsed = parsed_lines(spark, tables_dir).where(unit < fraction)
    valid = parsed.where(F.col("error").isNull())
    return valid.select(*LINE_KEY, *REQUEST_COLUMNS).distinct()


def daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(day, visitors)``: a summary of the addresses of each UTC day, of 16 KB at most, that can be merged with others."""
    seen = valid_rows(spark, tables_dir, ["ip", "ts"])
    return seen.groupBy(utc_day(F.col("ts")).alias("day")).agg(F.hll_sketch_agg("ip", 14).alias("visitors"))


def visitors_over(summaries: DataFrame, spans: list[int]) -> DataFrame:
    """For each day of ``summaries``, about how many addresses came in the ``spans`` of days that end with it."""
    later = summaries.select("visitors", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(max(spans) - 1)), lambda k: F.date_add("day", k))).alias("ago", "day"))
    within = later.join(summaries.select("day"), "day", "left_semi").groupBy("day")
    return within.agg(*(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("visitors")))).alias(f"ips_{n}") for n in spans))


def rolling_unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many addresses came in the 7 and the 28 days up to each day, from stored daily summaries.

    The logs are read once, to write the summaries; any other span of days can be answered
    from these by :func:`visitors_over`.
    """
    path = new_version(job_dir(spark, "daily_visitors", tables_dir))
    daily_visitors(spark, tables_dir).write.parquet(path)
    return visitors_over(spark.read.parquet(path), [7, 28])
