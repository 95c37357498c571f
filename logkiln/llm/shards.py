"""Shards for training: all rows in a reproducible random order, dealt out evenly.

Rows are numbered through the whole table, and a Feistel network maps each number to its
place in the shuffled order. Nothing is drawn or stored: anyone who knows the number of
rows and the seed can tell which row stands at a place and where a row went.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.records import mix
from logkiln.session import checkpointed

ROUNDS = 8
IN_PARTITION = 33  # bits of monotonically_increasing_id that count within a partition


def network(numbers: np.ndarray, side: int, keys: np.ndarray, back: bool) -> np.ndarray:
    """One pass of the Feistel network over 0 to side * side - 1, or of its inverse."""
    wide = np.uint64(side)
    left, right = numbers // wide, numbers % wide
    for key in keys[::-1] if back else keys:
        if back:
            left, right = (right + wide - mix(left + key) % wide) % wide, left
        else:
            left, right = right, (left + mix(right + key) % wide) % wide
    return left * wide + right


def shuffled_places(numbers: np.ndarray, rows: int, seed: int = 0, back: bool = False) -> np.ndarray:
    """Where each of the row numbers 0 to ``rows`` - 1 goes; with ``back``, the row that stands at each place.

    The network works on a square number of places. Those past the last row are walked
    through until the next one within the table, which keeps the mapping one to one.
    """
    side = isqrt(max(rows - 1, 0)) + 1
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed % 2**64))
    places = network(np.asarray(numbers, np.uint64), side, keys, back)
    while (beyond := np.flatnonzero(places >= rows)).size:
        places[beyond] = network(places[beyond], side, keys, back)
    return places.astype(np.int64)


def shard_rows(table: DataFrame, shards: int = 8, seed: int = 0, id_column: str = "doc_id") -> DataFrame:
    """``table`` with the ``shard`` and ``slot`` of each row.

    Shards differ by one row at most, and the slots of each count from 0 without gaps. The
    same rows get the same places however they are stored or partitioned. Rows are
    numbered in the order of their ids, nulls first; rows that share an id are told apart
    by their other columns, and rows equal in all columns are interchangeable. Columns
    named ``shard`` and ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    table = table.drop("shard", "slot")
    hashed = [F.col(f"`{field.name}`") for field in table.schema if "map<" not in field.dataType.simpleString()]
    # the position lets a range end amid equal rows, of which there may be any number
    ranked = table.withColumn("__tie", F.xxhash64(*hashed)).withColumn("__at", F.monotonically_increasing_id())
    order = [F.col(f"`{id_column}`"), F.col("__tie"), F.col("__at")]
    ranges = ranked.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = checkpointed(ranges.drop("__tie", "__at").withColumn("__place", F.monotonically_increasing_id()))
    sizes = placed.groupBy(F.shiftright("__place", IN_PARTITION).alias("part")).count().collect()  # a row per partition
    held = np.zeros(max([row["part"] for row in sizes], default=0) + 1, np.int64)
    for row in sizes:
        held[row["part"]] = row["count"]
    before, rows = np.cumsum(held) - held, int(held.sum())

    @F.arrow_udf("long")
    def place(at: pa.Array) -> pa.Array:
        at = at.to_numpy(zero_copy_only=False)
        return pa.array(shuffled_places(before[at >> IN_PARTITION] + (at & ((1 << IN_PARTITION) - 1)), rows, seed))

    dealt = placed.withColumn("__place", place("__place"))
    return dealt.withColumns({"shard": (F.col("__place") % shards).cast("int"), "slot": F.floor(F.col("__place") / shards)}).drop("__place")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`shard_rows` as one new folder per shard, its files and rows in the order of the slots."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
