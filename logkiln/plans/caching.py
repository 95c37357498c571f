"""What a cache in front of the site would save."""

from __future__ import annotations

from typing import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import LINE_KEY, valid_rows

REPLAYED = "uri string, requests long, fetches long, saved_bytes long"


def replay(seconds: Iterable[pd.DataFrame], lifetime_s: int) -> Iterator[pd.DataFrame]:
    """Replay requests through the cache, given all seconds of each URI in order.

    Each row stands for the ``n`` requests of a URI in one second. Only the last fetch is
    kept in mind, so memory does not grow with the number of requests to a URI.
    """
    stored, fetched_at = None, 0
    for part in seconds:
        fetched = []
        for uri, second in zip(part["uri"], part["second"]):
            stale = uri != stored or second - fetched_at > lifetime_s
            if stale:
                stored, fetched_at = uri, second
            fetched.append(stale)
        fetches = pd.Series(fetched, part.index, dtype="int64")
        yield pd.DataFrame({"uri": part["uri"], "requests": part["n"], "fetches": fetches,
                            "saved_bytes": part["bytes"] - part["first_bytes"] * fetches}).groupby("uri", as_index=False).sum()


def cache_savings(reqs: DataFrame, lifetime_s: int = 3600) -> DataFrame:
    """``(uri, requests, fetches, saved_bytes)`` of a cache that keeps each response for ``lifetime_s`` after its fetch.

    ``reqs`` has the line key, ``uri``, ``ts`` and ``resp_bytes``. Requests are summed by second
    first: of those in one second only the first can be a fetch. A URI then has at most as
    many rows as the logs have seconds, however often it is requested.
    """
    first = F.min(F.struct(*LINE_KEY, "resp_bytes"))["resp_bytes"]
    seconds = reqs.groupBy("uri", F.unix_seconds("ts").alias("second")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("resp_bytes").alias("bytes"), first.alias("first_bytes"))
    in_order = seconds.repartition("uri").sortWithinPartitions("uri", "second")
    parts = in_order.mapInPandas(lambda batches: replay(batches, lifetime_s), REPLAYED)
    return parts.groupBy("uri").agg(*[F.sum(c).alias(c) for c in ("requests", "fetches", "saved_bytes")])


def edge_cache_savings(spark: SparkSession, tables_dir: str, lifetime_s: int = 3600) -> DataFrame:
    """For each URI, how many successful GET requests a shared cache would have answered, and their bytes."""
    reqs = valid_rows(spark, tables_dir, [*LINE_KEY, "uri", "ts", "resp_bytes", "method", "status"], unquote=True)
    fetched = reqs.where((F.col("method") == "GET") & (F.col("status") == 200)).select(*LINE_KEY, "uri", "ts", "resp_bytes")
    return cache_savings(fetched.distinct(), lifetime_s)
