"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

Two 64-bit fingerprints within ``distance`` bits agree, but for one bit at most, in at
least one of ``distance // 2 + 1`` segments. So each fingerprint is filed under every
segment with every one of its bits left out, equal entries meet in a shuffle, and the
pairs that meet are compared in full.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.operators.components import smallest_reachable
from logkiln.llm.records import PACKED, bucket_count, dealt, mix, portions, unpack, utf8
from logkiln.session import shared_dir

SHINGLES_AT_ONCE = 1 << 18
SMALL_GROUP = 32
FILED = np.dtype([("value", "u8"), ("bit", "u1")])


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of the text's word shingles: a bit is 1 if set in over half of their hashes."""
    from xxhash import xxh64_intdigest

    found = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not found:
        return 0
    joined = b" ".join(found)
    edge = np.cumsum([0, *(len(w) + 1 for w in found)])
    width = min(words, len(found))
    begin, end = edge[: len(found) - width + 1], edge[width:] - 1
    votes = np.zeros(64, np.int64)
    for k in range(0, len(begin), SHINGLES_AT_ONCE):
        parts = map(slice, begin[k : k + SHINGLES_AT_ONCE].tolist(), end[k : k + SHINGLES_AT_ONCE].tolist())
        hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, parts), repeat(42)), "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(begin), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc, fingerprint)`` of every row, the fingerprint as a signed 64-bit number."""

    def of(batches):
        for batch in portions(batches):
            data, offsets = utf8(batch["text"])
            made = [fingerprint(data[a:b].tobytes(), words) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(np.array(made, np.uint64).view(np.int64))], ["doc", "fingerprint"])

    columns = F.col(f"`{id_column}`").cast("long").alias("doc"), F.col(f"`{text_column}`").cast("string").alias("text")
    return docs.select(*columns).mapInArrow(of, "doc long, fingerprint long")


def segments(distance: int) -> list[tuple[int, int]]:
    """Bit ranges such that fingerprints within ``distance`` bits differ by one bit at most in one of them."""
    edges = np.linspace(0, 64, distance // 2 + 2).astype(int).tolist()
    return list(zip(edges[:-1], edges[1:], strict=True))


def links_within(groups: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """Pairs that connect all fingerprints linked within their group; both arrays are sorted by group.

    Small groups give every linked pair. In large ones a search spreads from one
    fingerprint over those not yet reached, so each is reached once and a dense group
    of near copies costs little more than its size.
    """
    edges = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])[: len(groups)])
    size = np.diff(np.append(edges, len(groups)))
    own_size = np.repeat(size, size)
    out = [np.empty((0, 2), np.uint64)]
    for step in range(1, SMALL_GROUP):
        near = np.flatnonzero((groups[step:] == groups[:-step]) & (own_size[step:] <= SMALL_GROUP))
        if not len(near):
            break
        a, b = prints[near], prints[near + step]
        close = np.bitwise_count(a ^ b) <= distance
        out.append(np.stack([a[close], b[close]], axis=1))
    for begin, n in zip(edges[size > SMALL_GROUP], size[size > SMALL_GROUP], strict=True):
        left, waiting = prints[begin : begin + n], []
        while len(left):
            if not waiting:
                waiting, left = [left[0]], left[1:]
            here = waiting.pop()
            close = np.bitwise_count(left ^ here) <= distance
            if close.any():
                reached = left[close]
                out.append(np.stack([np.full(len(reached), here), reached], axis=1))
                waiting.extend(reached)
                left = left[~close]
    return np.concatenate(out)


def near_pairs(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints within ``distance`` bits, enough to connect all that are linked."""
    buckets = bucket_count(prints.sparkSession)
    cuts = segments(distance)

    def entries(bit: np.ndarray, values: np.ndarray) -> np.ndarray:
        """What must be equal for two fingerprints to meet: all bits of a segment but ``bit``."""
        segment = np.zeros(64, np.uint64)
        for low, high in cuts:
            segment[low:high] = (1 << high) - (1 << low)
        return mix((values & segment[bit] & ~(np.uint64(1) << bit.astype(np.uint64))) + mix(bit.astype(np.uint64) + np.uint64(1)))

    def file(batches):
        for batch in batches:
            filed = np.empty(64 * batch.num_rows, FILED)
            filed["value"] = np.tile(batch["fingerprint"].to_numpy().view(np.uint64), 64)
            filed["bit"] = np.repeat(np.arange(64), batch.num_rows)
            yield from dealt((entries(filed["bit"], filed["value"]) % np.uint64(buckets)).astype(np.int32), filed).to_batches()

    def meet(table):
        filed = unpack(table["packed"].to_pylist(), FILED)
        met = entries(filed["bit"], filed["value"])
        order = np.argsort(met, kind="stable")
        pairs = np.unique(links_within(met[order], filed["value"][order], distance), axis=0).view(np.int64)
        return pa.table({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})

    return prints.select("fingerprint").distinct().mapInArrow(file, PACKED).groupBy("bucket").applyInArrow(lambda table: meet(table), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document with its fingerprint and the smallest id among those it is linked to.

    Returns ``(doc, fingerprint, component)`` for each row of ``docs``. Documents link
    when their fingerprints differ in ``distance`` bits at most, and components follow
    links over any number of steps. Texts with fewer than ``words`` words count as one
    shingle; a null, empty or blank text has fingerprint zero and links like any other.
    A null id never names a component unless all its members lack an id.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, words, id_column, text_column).checkpoint()
    linked = smallest_reachable(near_pairs(prints, distance))
    group = F.coalesce("root", "fingerprint")
    rooted = prints.join(linked, prints["fingerprint"] == linked["node"], "left").select("doc", "fingerprint", group.alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc").alias("component"))
    return rooted.join(smallest, "root").select("doc", "fingerprint", "component")
