"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` that can reach a smaller one; ``root`` is the smallest.

    Two steps alternate until nothing changes. In the first, each node ties its larger
    neighbours to its smallest one; in the second, it ties itself and its smaller
    neighbours to that one. Links only ever get replaced, so the table never grows, and
    the number of rounds grows with the logarithm of the longest path. Nodes are
    numbers or texts; null links and links of a node to itself count for nothing.
    """
    shared_dir(links.sparkSession)
    down = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    before = None
    while True:
        state = down.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % 2**40)).first()
        if state == before:
            return down
        before = state
        both = down.union(down.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("least"))
        larger = both.where("root > node").join(nearest, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        nearest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(nearest, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        down = smaller.union(nearest.select("node", "least")).distinct().checkpoint()
