"""Packed records: many small numpy rows in one Spark row, dealt out by bucket.

A job that needs tens of numbers for every line of text would drown in Spark rows.
Its tasks keep such numbers in numpy structured arrays instead and hand Spark one
binary value for each bucket they write to; Spark still does all the shuffling.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PACKED = "bucket int, packed binary"
PACKED_SCHEMA = pa.schema([("bucket", pa.int32()), ("packed", pa.binary())])


#: Bytes of text whose records share a bucket; a task holds one bucket at a time, and some times its size.
BUCKET_BYTES = 1 << 25


def bucket_count(spark: SparkSession, size: int = 0, most: int = BUCKET_BYTES) -> int:
    """Buckets to deal ``size`` bytes into: of ``most`` bytes on average, and two for each shuffle partition at least."""
    return max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // most))


def text_size(docs: DataFrame, column: str) -> int:
    """The bytes of all texts together; only this column is read."""
    return docs.agg(F.sum(F.octet_length(F.col(f"`{column}`").cast("string")))).first()[0] or 0


def pack(records: np.ndarray) -> bytes:
    """All first bytes of the records, then all second bytes and so on, which compresses well."""
    return records.view(np.uint8).reshape(len(records), records.dtype.itemsize).T.tobytes()


def unpack(blobs, dtype: np.dtype) -> np.ndarray:
    """The records of several packed values, in order."""
    parts = []
    for blob in blobs:
        flat = np.frombuffer(blob, np.uint8).reshape(dtype.itemsize, -1)
        parts.append(np.ascontiguousarray(flat.T).view(dtype).reshape(-1))
    return np.concatenate(parts) if parts else np.empty(0, dtype)


def by_bucket(bucket: np.ndarray, records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket numbers in use, the records sorted by bucket, and where each bucket begins and ends."""
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    return found, records[order], np.append(starts, len(order))


def dealt(bucket: np.ndarray, records: np.ndarray) -> pa.Table:
    """One (bucket, packed) row for each bucket that has records."""
    found, records, at = by_bucket(bucket, records)
    packed = [pack(records[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    return pa.table({"bucket": pa.array(found, pa.int32()), "packed": pa.array(packed, pa.binary())})


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column end to end, and the n + 1 offsets of its values; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def portions(batches, column: str = "text", most: int = 1 << 23):
    """The same rows in batches whose texts take ``most`` bytes together, or one row if it is larger.

    Tasks that make many numbers or words of a text stay small this way. What Arrow has
    set aside for a batch goes back before the next, as workers live on between tasks.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // most
        edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield batch.slice(a, b - a)
        pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
