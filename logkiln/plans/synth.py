"""Synthetic traffic: reproducible request tables and access logs from a weighted profile.

Rows come from ``spark.range(n)``; every field of row ``id`` is drawn from its own
64-bit hash of ``(seed, id, field)``, so the result depends only on the seed and
the parameters, never on partitioning. A draw finds its choice in a join with the
profile, which Spark broadcasts while it is small.

A profile is a set of rows ``(profile, field, choice, weight)`` (the
``traffic_profiles`` table). Within a field a choice is drawn with probability
weight / total weight; for ``bytes`` the choice is an inclusive range ``lo-hi``
and the value is uniform within it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.logtime import clf_time, instant_to_local
from ..session import job_dir, new_version
from ..sources.lines import read_table, scan_log_lines, table_path
from ..sources.sinks import write_text
from .common import requests

FIELDS = ["ip", "method", "uri", "protocol", "status", "bytes", "referrer", "user_agent"]

DEFAULT_END = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
DAY_SECONDS = 86400


def _draw(seed: int, field: str, modulus: Column | int) -> Column:
    """A uniform integer in ``[0, modulus)`` from the hash of (seed, id, field)."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(field))
    return F.pmod(h, modulus if isinstance(modulus, Column) else F.lit(modulus))


def _slot(draw: Column, slots: Column | int, total: Column | int) -> Column:
    """Which of ``slots`` equal parts of ``[0, total)`` a draw falls into."""
    return F.floor(draw * slots / total)


def weighted_choices(profiles: DataFrame, profile: str) -> DataFrame:
    """The choices of ``profile`` with the draws, ``first`` up to but not ``end``, that choose them.

    A field's draws are cut into as many slots as it has choices, and a choice has a row for
    each slot that it reaches into. A draw thus finds its choice by an equality join on the
    slot, among two rows on average, however many choices there are.
    """
    rows = profiles.where((F.col("profile") == profile) & (F.col("weight") > 0))
    field = Window.partitionBy("field")
    weight = F.col("weight").cast("bigint")
    end = F.sum(weight).over(field.orderBy("choice"))
    ranged = rows.select("field", "choice", (end - weight).alias("first"), end.alias("end"),
                         F.sum(weight).over(field).alias("total"), F.count(F.lit(1)).over(field).alias("slots"))
    return ranged.withColumn("slot", F.explode(F.sequence(
        _slot(F.col("first"), F.col("slots"), F.col("total")), _slot(F.col("end") - 1, F.col("slots"), F.col("total")))))


def generate_from_profile(spark: SparkSession, choices: DataFrame, n: int, seed: int,
                          end: dt.datetime = DEFAULT_END) -> DataFrame:
    """``n`` typed requests ``(id, ip, user, ts, method, uri, protocol, status, resp_bytes, referrer, user_agent)``.

    ``choices`` comes from :func:`weighted_choices`.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    # one row a field
    sizes = {r["field"]: r for r in choices.where(F.col("field").isin(FIELDS)).select("field", "total", "slots").distinct().collect()}
    missing = [f for f in FIELDS if f not in sizes]
    if missing:
        raise ValueError(f"the profile has no positive weight for {missing}")
    drawn = spark.range(n)
    for field in FIELDS:
        total, slots = sizes[field]["total"], sizes[field]["slots"]
        own = choices.where(F.col("field") == field).select("slot", "first", "end", F.col("choice").alias(field))
        draw = drawn.withColumn("_draw", _draw(seed, field, total)).withColumn("slot", _slot(F.col("_draw"), slots, total))
        found = draw.join(own, "slot").where((F.col("_draw") >= F.col("first")) & (F.col("_draw") < F.col("end")))
        drawn = found.drop("slot", "_draw", "first", "end")
    bounds = F.split("bytes", "-")
    low, high = bounds[0].cast("bigint"), bounds[1].cast("bigint")
    return drawn.select(
        "id", "ip", F.lit("-").alias("user"),
        F.timestamp_seconds(F.lit(int(end.timestamp())) - 1 - _draw(seed, "ts", DAY_SECONDS)).alias("ts"),
        "method", "uri", "protocol", F.col("status").cast("int").alias("status"),
        (low + _draw(seed, "resp_bytes", high - low + 1)).alias("resp_bytes"), "referrer", "user_agent",
    )


def format_log_line() -> Column:
    """The combined-format line of a typed request (quotes added, as written by servers).

    Needs ``ip``, ``user``, ``local_ts``, ``tz_offset_min``, ``method``, ``uri``,
    ``protocol``, ``status``, ``resp_bytes``, ``referrer`` and ``user_agent`` with
    quotes stripped.
    """
    return F.concat(
        F.col("ip"), F.lit(" - "), F.col("user"), F.lit(" ["), clf_time(F.col("local_ts"), F.col("tz_offset_min")),
        F.lit('] "'), F.col("method"), F.lit(" "), F.col("uri"), F.lit(" "), F.col("protocol"), F.lit('" '),
        F.col("status").cast("string"), F.lit(" "), F.col("resp_bytes").cast("string"), F.lit(' "'),
        F.col("referrer"), F.lit('" "'), F.col("user_agent"), F.lit('"'),
    )


def generate_requests(spark: SparkSession, tables_dir: str, profile: str = "storefront", n: int = 1_000_000,
                      seed: int = 42, end: dt.datetime = DEFAULT_END) -> DataFrame:
    """A reproducible synthetic request table drawn from a stored traffic profile."""
    choices = weighted_choices(read_table(spark, tables_dir, "traffic_profiles"), profile)
    return generate_from_profile(spark, choices, n, seed, end)


def generate_access_log(spark: SparkSession, tables_dir: str, profile: str = "storefront", n: int = 1_000_000,
                        seed: int = 42, end: dt.datetime = DEFAULT_END, path: str | None = None) -> DataFrame:
    """Write a reproducible synthetic access log (offset +0000) as text and return its lines.

    ``path`` must be a new folder; without it the log goes to a new version folder
    in the job folder.
    """
    reqs = generate_requests(spark, tables_dir, profile, n, seed, end)
    local = reqs.withColumns({"local_ts": instant_to_local(F.col("ts"), F.lit(0)), "tz_offset_min": F.lit(0)})
    lines = local.select(format_log_line().alias("line"))
    out = path or new_version(job_dir(spark, "generate_access_log", tables_dir))
    write_text(lines, out)
    return scan_log_lines(spark, out).withColumnRenamed("value", "line")


def learned_profile(reqs: DataFrame, profile: str) -> DataFrame:
    """The profile of typed requests: each value of each field, weighted by its requests; response sizes in ranges that double."""
    size = F.length(F.bin("resp_bytes"))
    low, high = F.pow(2, size - 1).cast("bigint"), F.pow(2, size).cast("bigint") - 1
    value = {field: F.col(field) for field in FIELDS if field != "bytes"}
    value |= {"status": F.col("status").cast("string"), "bytes": F.when(F.col("resp_bytes") == 0, "0-0").otherwise(F.concat_ws("-", low, high))}
    # fields of few values are counted together with the agent first, so each request makes half as many rows
    few = ["method", "protocol", "status", "bytes"]
    alone = [F.struct(F.lit(field).alias("field"), value[field].alias("choice"), *(F.lit(None).cast("string").alias(f) for f in few)) for field in ("ip", "uri", "referrer")]
    together = F.struct(F.lit("user_agent").alias("field"), F.col("user_agent").alias("choice"), *(value[f].alias(f) for f in few))
    counted = reqs.select(F.inline(F.array(*alone, together))).groupBy("field", "choice", *few).agg(F.count("*").alias("weight"))
    parts = [F.struct("field", "choice"), *(F.struct(F.lit(f).alias("field"), F.col(f).alias("choice")) for f in few)]
    choices = counted.select("weight", F.inline(F.array(*parts))).where(F.col("choice").isNotNull())
    return choices.groupBy("field", "choice").agg(F.sum("weight").alias("weight")).select(F.lit(profile).alias("profile"), "field", "choice", "weight")


def traffic_profile_from_logs(spark: SparkSession, tables_dir: str, profile: str = "learned", target: str | None = None) -> DataFrame:
    """Learn a traffic profile from the logs and store it as the table ``traffic_profiles`` of the folder ``target``.

    :func:`generate_requests` can then draw traffic like that of the logs from this folder.
    """
    reqs = requests(spark, tables_dir, ["ip", "method", "uri", "protocol", "status", "resp_bytes", "referrer", "user_agent"], unquote=True)
    place = table_path(target or new_version(job_dir(spark, "traffic_profile", tables_dir)), "traffic_profiles")
    learned_profile(reqs, profile).write.parquet(place)
    return spark.read.parquet(place)
