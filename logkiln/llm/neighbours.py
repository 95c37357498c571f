"""Nearest neighbours by a block matrix join.

Vectors are packed into blocks. Each block of queries meets each block of candidates in a
tile: products of 8-bit copies give every distance within known bounds, only pairs that can
still be among the nearest are computed again from the original vectors, and the nearest of
all tiles are merged.
"""

from __future__ import annotations

from heapq import merge
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
LANE_ROWS = 1 << 16


def usable(vectors: pa.Array) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Rows with a vector that takes part, and their values, by dimension."""
    groups: dict[int, list] = {}
    for row, vector in enumerate(vectors.to_pylist()):
        if vector is not None and None not in vector:
            groups.setdefault(len(vector), []).append((row, vector))
    out = {}
    for size, own in groups.items():
        rows, values = np.array([r for r, _ in own]), np.array([v for _, v in own], np.float64).reshape(len(own), size)
        good = np.isfinite(values).all(axis=1) & values.any(axis=1)
        if good.any():
            out[size] = (rows[good], values[good])
    return out


def quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit copies of the vectors, the scale of each, and how far each copy is from its vector."""
    scale = np.abs(values).max(axis=1) / 127
    scale[scale == 0] = 1  # the largest value may be too small to divide
    small = np.rint(values / scale[:, None]).astype(np.int8)
    return small, scale, np.sqrt(np.square(values - small * scale[:, None]).sum(axis=1))


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """For each query, its ``k`` nearest vectors but itself, as sorted (distance, id) pairs."""
    (small_q, scale_q, off_q), (small, scale, off) = quantised(queries), quantised(vectors)
    length = np.square(small.astype(np.float64)).sum(axis=1) * scale**2
    # sums of products of 8-bit numbers are exact in single precision up to 1,040 dimensions
    exact = np.float32 if queries.shape[1] <= 1040 else np.float64
    right = small.astype(exact)
    for begin in range(0, len(queries), 64):
        part = slice(begin, begin + 64)
        product = (small_q[part].astype(exact) @ right.T).astype(np.float64) * scale_q[part, None] * scale
        own = np.square(small_q[part].astype(np.float64)).sum(axis=1) * scale_q[part] ** 2
        rough = np.sqrt(np.maximum(0, own[:, None] + length - 2 * product))
        slack = (off_q[part, None] + off) * (1 + 1e-9) + 1e-7 * (1 + np.sqrt(own[:, None] + length))
        far = rough + slack
        far[query_ids[part, None] == ids] = np.inf
        limit = np.partition(far, k - 1, axis=1)[:, k - 1] if len(ids) > k else np.full(len(far), np.inf)
        for row, near in enumerate((rough - slack <= limit[:, None]) & (query_ids[part, None] != ids)):
            chosen = np.flatnonzero(near)
            distance = np.sqrt(np.square(vectors[chosen] - queries[begin + row]).sum(axis=1))
            best = np.lexsort((ids[chosen], distance))[:k]
            yield int(query_ids[begin + row]), list(zip(distance[best].tolist(), ids[chosen[best]].tolist(), strict=True))


def nearest_vectors(table: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", lane_rows: int = LANE_ROWS) -> DataFrame:
    """The ``k`` nearest rows of ``table`` to each row of ``queries``, by Euclidean distance.

    Returns ``(query_id, rank, vec_id, score)``: rank 1 is the nearest, equal distances go
    by the smaller id, and the score is the distance in double precision. A query is not
    its own neighbour; with fewer than ``k`` candidates all are returned. The search is
    exact: bounds on the rounding of the 8-bit copies decide which pairs to drop.

    Rows without an id, and vectors that are null, zero, or hold null or non-finite values
    take no part, nor do vectors of other lengths than the query's. A row that occurs
    several times counts once. Other columns are not used.

    Each task compares about ``lane_rows`` queries with as many candidates or fewer, so it
    stays as small when there are more of either; the result does not depend on it.
    """
    down = -(-queries.count() // lane_rows) or 1
    across = max(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-table.count() // lane_rows))

    def blocks(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            for size, (rows, values) in usable(batch["vector"]).items():
                for a in range(0, len(rows), BLOCK_ROWS):
                    part = slice(a, a + BLOCK_ROWS)
                    yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([int(ids[rows[a]])], pa.int64()), pa.array([ids[rows[part]].tobytes()], pa.binary()), pa.array([values[part].tobytes()], pa.binary())], ["size", "first", "ids", "vectors"])

    def packed(rows: DataFrame) -> DataFrame:
        columns = F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector")
        return rows.select(*columns).where("id is not null").mapInArrow(blocks, "size int, first long, ids binary, vectors binary")

    def opened(blocks_: pa.Table):
        for size, ids, vectors in zip(*(blocks_[x].to_pylist() for x in ("size", "ids", "vectors")), strict=True):
            yield size, np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, size)

    def tiles(left, right):
        """One lane: its blocks of queries against its blocks of candidates."""
        found: dict[int, list] = {}
        for size, ids, vectors in opened(right):
            for own, query_ids, queries_ in opened(left):
                if own == size:
                    for query, near in nearest_in_tile(query_ids, queries_, ids, vectors, k):
                        found[query] = closest(found.get(query, []), near)
        return as_rows(found)

    def closest(one: list, other: list) -> list:
        """Merge two sorted lists; a repeated row counts once."""
        return list(islice(dict.fromkeys(merge(one, other)), k))

    def as_rows(found: dict[int, list]) -> pa.Table:
        sizes = [len(x) for x in found.values()]
        pairs = [p for near in found.values() for p in near]
        return pa.table({"query_id": pa.array(np.repeat(np.array(list(found), np.int64), sizes)), "vec_id": pa.array([i for _, i in pairs], pa.int64()), "score": pa.array([d for d, _ in pairs], pa.float64())})

    # lanes form a grid: queries are dealt to its rows and candidates to its columns
    def dealt(count: int):
        return F.pmod(F.xxhash64("first", "ids"), F.lit(count))

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    candidates = packed(table).withColumn("row", every(down)).withColumn("lane", F.col("row") * across + dealt(across)).drop("row")
    asked = packed(queries).withColumn("column", every(across)).withColumn("lane", dealt(down) * across + F.col("column")).drop("column")
    near = asked.groupBy("lane").cogroup(candidates.groupBy("lane")).applyInArrow(lambda left, right: tiles(left, right), "query_id long, vec_id long, score double")
    # a query's rows: k from each lane of its row at most
    best = near.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "near")).select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score")
