"""Site navigation: page-to-page transitions from internal referrers, and PageRank over them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.tokens import url_path
from ..session import checkpointed
from .common import requests

SITE = "shop.example.test"


def transitions(reqs: DataFrame, site: str = SITE) -> DataFrame:
    """Count (from_path, to_path) pairs of requests whose referrer is a page of ``site``.

    ``reqs`` holds unquoted ``referrer`` and ``uri``. The referrer must be
    ``http://`` or ``https://``, then exactly the site host in any case, then ``/``,
    ``?`` or the end. Paths are cut before ``?`` or ``#`` and compared as written.
    """
    host = re.escape(site)
    pattern = rf"(?s)^https?://(?i:{host})([/?].*)?\z"
    rest = F.regexp_extract(F.col("referrer"), pattern, 1)
    from_path = url_path(rest)
    internal = reqs.where(F.col("referrer").rlike(pattern))
    pairs = internal.select(
        F.when(from_path == "", F.lit("/")).otherwise(from_path).alias("from_path"),
        url_path("uri").alias("to_path"),
    )
    return pairs.groupBy("from_path", "to_path").agg(F.count(F.lit(1)).alias("hits"))


def uri_transitions(spark: SparkSession, tables_dir: str, site: str = SITE) -> DataFrame:
    return transitions(requests(spark, tables_dir, ["referrer", "uri"], unquote=True), site)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, check_every: int = 5,
             max_iter: int = 500) -> DataFrame:
    """Stationary PageRank of a weighted graph ``(src, dst, weight)``: ``(node, rank)``.

    The rank of nodes without out-edges is spread evenly, as is the teleport term, so both
    only scale all ranks alike. The rounds therefore leave them out: each node gets 1 plus
    ``damping`` times what its in-edges bring, and a round reads the ranks before it once.
    Every ``check_every`` rounds the ranks are written to the shared folder (cutting the
    lineage) and scaled to the size that they keep once they are right. Iteration stops when
    the largest and smallest growth of a rank since the last check are within ``tol``, far
    inside the 1e-4 relative accuracy the fixed point is needed to. Ranks sum to 1.
    """
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = checkpointed(
        edges.join(out_w, "src").select("src", "dst", (damping * F.col("weight") / F.col("_out")).alias("p")))
    ends = edges.select(F.inline(F.array(F.struct(F.col("src").alias("node"), F.lit(True).alias("sends")),
                                         F.struct(F.col("dst").alias("node"), F.lit(False).alias("sends")))))
    nodes = checkpointed(ends.groupBy("node").agg(F.lit(1.0).alias("rank"), F.max("sends").alias("sends")))
    ranks = previous = nodes
    for i in range(1, max_iter + 1):
        brought = links.join(ranks, links["src"] == ranks["node"]).select(
            F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("rank"), F.lit(False).alias("sends"))
        ranks = nodes.union(brought).groupBy("node").agg(F.sum("rank").alias("rank"), F.max("sends").alias("sends"))
        if i % check_every == 0 or i == max_iter:
            ranks = checkpointed(ranks)
            growth = F.col("rank") / F.col("_old")
            seen = ranks.join(previous.select("node", F.col("rank").alias("_old")), "node").agg(
                F.count(F.lit(1)).alias("n"), F.sum("rank").alias("all"), F.sum(F.when(F.col("sends"), F.col("rank")).otherwise(0.0)).alias("sent"),
                (F.max(growth) / F.min(growth) - 1).alias("change")).first()
            if not seen["n"] or seen["change"] < tol:
                return ranks.select("node", (F.col("rank") / F.lit(seen["all"])).alias("rank"))
            previous = ranks
            ranks = ranks.withColumn("rank", F.col("rank") * (seen["n"] / (seen["all"] - damping * seen["sent"])))
    raise RuntimeError(f"ranks still changed by {seen['change']:g} after {max_iter} rounds")


def page_rank(spark: SparkSession, tables_dir: str, site: str = SITE) -> DataFrame:
    """PageRank of site pages over internal navigation, with the hits arriving at each page."""
    edges = checkpointed(uri_transitions(spark, tables_dir, site))
    graph = edges.select(F.col("from_path").alias("src"), F.col("to_path").alias("dst"),
                         F.col("hits").cast("double").alias("weight"))
    ranks = pagerank(graph)
    in_hits = edges.groupBy(F.col("to_path").alias("node")).agg(F.sum("hits").cast("bigint").alias("in_hits"))
    return ranks.join(in_hits, "node", "left").select(
        F.col("node").alias("path"), "rank", F.coalesce("in_hits", F.lit(0)).cast("bigint").alias("in_hits")
    )


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that link to a missing path: how often it was missed, when, and when it last worked.

    Paths and pages are cut before ``?`` or ``#``. A request without a referrer names no
    link but does show whether a path works.
    """
    reqs = requests(spark, tables_dir, ["referrer", "uri", "status", "ts"], unquote=True)
    missing = F.when(F.col("status").isin(404, 410), F.col("ts"))
    links = checkpointed(reqs.groupBy(url_path("referrer").alias("page"), url_path("uri").alias("path")).agg(
        F.count(missing).alias("hits"), F.min(missing).alias("first_seen"), F.max(missing).alias("last_seen"),
        F.max(F.when(F.col("status").between(200, 399), F.col("ts"))).alias("ok")))
    broken = links.where((F.col("hits") > 0) & ~F.col("page").isin("", "-")).drop("ok")
    return broken.join(links.groupBy("path").agg(F.max("ok").alias("last_ok")), "path").select(
        "page", "path", "hits", "first_seen", "last_seen", "last_ok")
