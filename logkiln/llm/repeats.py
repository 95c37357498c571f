"""Removal of long repeated byte strings from a collection of texts.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier: in a
document with a smaller id, or earlier in the same document. The work runs in four
exchanges, each of small packed records but for one that moves the texts:

1. Every window of ``length`` bytes picks the stretch of ``GRAM`` bytes in it with the
   smallest hash. Equal windows pick equal stretches, so only windows whose stretch
   occurs again anywhere can repeat. Neighbouring windows mostly share their pick.
2. The occurrences of each stretch meet. Runs of windows with the same bytes throughout
   are kept twice; all later ones are known to repeat as soon as the second does.
   Each run gets a family, named after the place where its stretch occurs first.
3. The bytes of the runs are cut from the documents, neighbours of one family as one.
4. Each family is searched with a Burrows-Wheeler transform for groups of equal windows,
   and every window but the earliest of its group marks its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.records import BUCKET_BYTES, PACKED, PACKED_SCHEMA, bucket_count, by_bucket, dealt, mix, pack, text_size, unpack, utf8
from logkiln.llm.suffixes import prefix_groups, sort_suffixes

GRAM = 40
BLOCK = 1 << 20  # windows hashed at a time; their numbers fit into the low bits of a hash
SEARCHED = 1 << 20  # bytes that one transform holds, or one family if it is larger
FAMILY_SPAN = 256
CROWDED = 2000  # runs around one stretch from which it is a family of its own

#: A run of windows: ``run`` of them from byte ``at`` on, of the document with this id and
#: this checksum (which tells apart different texts under one id).
RUN = [("doc", "i8"), ("check", "u4"), ("at", "i4"), ("run", "i4")]
PICKED = np.dtype([("gram", "u8"), ("content", "u8"), *RUN])
FOUND = np.dtype([("family", "u8"), *RUN])
REPEATED = np.uint64(0)  # the family of runs that are known to repeat


def grams(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every stretch of ``width`` bytes, by joining hashes of shorter ones."""
    part = mix(data.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    factor, size = 0x9E3779B97F4A7C15, 1
    whole, done = None, 0
    while size <= width:
        if width & size:
            if whole is None:
                whole = part
            else:
                n = len(part) - done
                whole = whole[:n] * np.uint64(factor) + part[done:]
            done += size
        if 2 * size <= width:
            part = part[:-size] * np.uint64(factor) + part[size:]
            factor = factor * factor % 2**64
        size *= 2
    return mix(whole)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def picks(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray, checks: np.ndarray, length: int) -> np.ndarray:
    """Runs of windows that pick the same stretch, for texts that lie end to end in ``data``."""
    low = np.uint64(2 * BLOCK - 1)
    out = [np.empty(0, PICKED)]
    for begin in range(0, len(data) - length + 1, BLOCK):
        gram = grams(data[begin : begin + BLOCK + length - 1], GRAM)
        ranked = (gram & ~low) | np.arange(len(gram), dtype=np.uint64)
        pick = (sliding_min(ranked, length - GRAM + 1) & low).astype(np.int64)
        start = np.arange(begin, begin + len(pick))
        doc = np.searchsorted(offsets, start, side="right") - 1
        first = np.flatnonzero((np.diff(pick, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
        doc, at = doc[first], first + begin
        run = np.minimum(np.append(first[1:], len(pick)) + begin, offsets[doc + 1] - length + 1) - at
        inside = run > 0  # no window reaches over the end of its text
        first, doc, at, run = first[inside], doc[inside], at[inside], run[inside]
        made = np.empty(len(first), PICKED)
        made["gram"] = gram[pick[first]]
        # these stretches cover the whole run
        end = first + run + length - 1
        content = run.astype(np.uint64)
        for piece in (first, first + GRAM, first + length - GRAM, end - 2 * GRAM, end - GRAM):
            content = mix(content * np.uint64(3) + gram[piece])
        made["content"] = content
        made["doc"], made["check"], made["at"], made["run"] = docs[doc], checks[doc], at - offsets[doc], run
        out.append(made)
    return np.concatenate(out)


def settle(found: np.ndarray, only_repeated: bool) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into those to search, two of each content, and those known to repeat.

    With ``only_repeated``, ``found`` holds all runs of its stretches, and stretches
    that occur once are dropped.
    """
    order = np.argsort(found["gram"], kind="stable")
    gram = found["gram"][order]
    twin = gram[1:] == gram[:-1]
    many = np.append(twin, False) | np.append(False, twin)
    single = found[:0] if only_repeated else found[order[~many]]
    found = found[order[many]]
    found = found[np.lexsort([found[x] for x in ("check", "at", "doc", "content", "gram")])]
    if len(found):  # a row that is there twice is one document
        found = found[np.append(True, found[1:] != found[:-1])]
    group = np.append(True, (found["gram"][1:] != found["gram"][:-1]) | (found["content"][1:] != found["content"][:-1]))[: len(found)]
    begin = np.flatnonzero(group)[np.cumsum(group) - 1]
    later = (found["doc"] != found["doc"][begin]) | (found["at"] != found["at"][begin])
    extra = later & (np.arange(len(found)) - begin >= 2)
    return np.concatenate([single, found[~extra]]), found[extra]


def known(runs: np.ndarray) -> np.ndarray:
    out = np.empty(len(runs), FOUND)
    out["family"] = REPEATED
    for name, _ in RUN:
        out[name] = runs[name]
    return out


def checksums(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    from zlib import crc32

    return np.fromiter((crc32(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)), np.uint32, len(offsets) - 1)


def pick_windows(batches, length: int, buckets: int):
    """Step 1. Each row: the runs of one batch of documents whose stretches fall into one bucket."""
    for batch in batches:
        data, offsets = utf8(batch["text"])
        docs = batch["doc"].to_numpy(zero_copy_only=False)
        search, extra = settle(picks(data, offsets, docs, checksums(data, offsets), length), only_repeated=False)
        found, search, at = by_bucket((search["gram"] % np.uint64(buckets)).astype(np.int32), search)
        rows = [(k, pack(search[a:b]), None) for k, a, b in zip(found, at[:-1], at[1:], strict=True)]
        if len(extra):
            rows.append((int(docs[0]) % buckets, None, pack(known(extra))))
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["bucket", "packed", "repeated"])


def name_families(table: pa.Table, buckets: int) -> pa.Table:
    """Step 2, for the stretches of one bucket: runs to search and runs known to repeat, by document."""
    picked = unpack((x for x in table["packed"].to_pylist() if x is not None), PICKED)
    repeated = unpack((x for x in table["repeated"].to_pylist() if x is not None), FOUND)
    search, extra = settle(picked, only_repeated=True)
    out = known(search)
    if len(search):
        begin = np.flatnonzero(np.append(True, search["gram"][1:] != search["gram"][:-1]))
        size = np.diff(np.append(begin, len(search)))
        place = np.empty(len(search), np.int64)
        place[np.lexsort((search["at"], search["doc"]))] = np.arange(len(search))
        earliest = np.empty(len(search), np.int64)
        earliest[place] = np.arange(len(search))
        first = search[earliest[np.minimum.reduceat(place, begin)]]
        near = mix(first["doc"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (first["at"] // FAMILY_SPAN).astype(np.uint64))
        out["family"] = np.repeat(np.where(size > CROWDED, mix(first["gram"]), near) | np.uint64(1), size)
    out = np.concatenate([out, known(extra), repeated])
    return dealt(document_bucket(out["doc"], buckets), out)


def document_bucket(doc: np.ndarray, buckets: int) -> np.ndarray:
    return (doc % buckets).astype(np.int32)


def documents_of(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, offsets, ids and checksums of the documents of one bucket."""
    data, offsets = utf8(texts["text"])
    return data, offsets, texts["doc"].to_numpy(), checksums(data, offsets)


def rows_of(runs: np.ndarray, docs: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each document row with each of its runs: positions in ``runs``, which is sorted, and row numbers."""
    own = runs["doc"].astype(np.uint64) * np.uint64(2**32 + 1) ^ (runs["check"].astype(np.uint64) << np.uint64(20))
    want = docs.astype(np.uint64) * np.uint64(2**32 + 1) ^ (checks.astype(np.uint64) << np.uint64(20))
    order = np.lexsort((runs["at"], own))
    low, high = np.searchsorted(own[order], want), np.searchsorted(own[order], want, side="right")
    size = high - low
    rows = np.repeat(np.arange(len(docs)), size)
    return order[np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)], rows


def cut_runs(runs: pa.Table, texts: pa.Table, length: int, buckets: int) -> pa.Table:
    """Step 3, for the documents of one bucket: the bytes of the runs to search, by family."""
    found = unpack(runs["packed"].to_pylist(), FOUND)
    data, offsets, docs, checks = documents_of(texts)
    done = found[found["family"] == REPEATED]
    found = found[found["family"] != REPEATED]
    which, row = rows_of(found, docs, checks)
    _, once = np.unique(which, return_index=True)  # a repeated row is cut once
    once.sort()
    found, row = found[which[once]], row[once]
    out = {"bucket": [], "packed": [], "bytes": []}
    if len(found):
        joined = (row[1:] == row[:-1]) & (found["family"][1:] == found["family"][:-1]) & (found["at"][1:] == found["at"][:-1] + found["run"][:-1])
        begin = np.flatnonzero(np.append(True, ~joined))
        pieces = found[begin]
        pieces["run"] = np.add.reduceat(found["run"], begin)
        start = offsets[row[begin]] + pieces["at"]
        order = np.argsort(pieces["family"] % np.uint64(buckets), kind="stable")
        pieces, start = pieces[order], start[order]
        used, at = np.unique(pieces["family"] % np.uint64(buckets), return_index=True)
        for k, a, b in zip(used.tolist(), at, np.append(at[1:], len(pieces)), strict=True):
            out["bucket"].append(k)
            out["packed"].append(pack(pieces[a:b]))
            out["bytes"].append(b"".join(data[s : s + n + length - 1].tobytes() for s, n in zip(start[a:b].tolist(), pieces["run"][a:b].tolist(), strict=True)))
    if len(done):
        out["bucket"].append(int(done["doc"][0] % buckets))
        out["packed"].append(pack(done))
        out["bytes"].append(None)
    return pa.table(out, schema=pa.schema([*PACKED_SCHEMA, ("bytes", pa.binary())]))


def repeated_windows(pieces: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """Runs of windows in ``pieces``, whose bytes lie end to end in ``data``, that also start earlier."""
    size = pieces["run"].astype(np.int64) + length - 1
    begin = np.cumsum(size + 1) - (size + 1)
    text = np.zeros(int(begin[-1] + size[-1] + 1), np.uint16)
    filled = np.ones(len(text), bool)
    filled[begin + size] = False
    text[filled] = data.astype(np.uint16) + 1
    order = sort_suffixes(text, length)
    group = np.cumsum(prefix_groups(text, order, length))
    owner = np.repeat(np.arange(len(pieces)), size + 1)[order]
    shift = order - begin[owner]
    window = shift < pieces["run"][owner]
    group, owner, shift = group[window], owner[window], shift[window]
    doc, at = pieces["doc"][owner], pieces["at"][owner] + shift
    # the earliest start of each group: by document, then by place in it
    place = doc_order(pieces["doc"])[owner] * np.int64(2**31) + at
    edges = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    earliest = np.repeat(np.minimum.reduceat(place, edges), np.diff(np.append(edges, len(group))))
    later = place > earliest
    owner, at = owner[later], at[later]
    sort = np.lexsort((at, owner))
    owner, at = owner[sort], at[sort]
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + 1))[: len(at)])
    out = known(pieces[owner[first]])
    out["at"], out["run"] = at[first], np.diff(np.append(first, len(at)))
    return out


def doc_order(docs: np.ndarray) -> np.ndarray:
    return np.unique(docs, return_inverse=True)[1].astype(np.int64)


def search_families(table: pa.Table, length: int, buckets: int) -> pa.Table:
    """Step 4, for the families of one bucket: runs of windows that also start earlier, by document."""
    out, pieces, data = [np.empty(0, FOUND)], [np.empty(0, FOUND)], [np.empty(0, np.uint8)]
    for packed, raw in zip(table["packed"].to_pylist(), table["bytes"].to_pylist(), strict=True):
        records = unpack([packed], FOUND)
        if raw is None:
            out.append(records)
        else:
            pieces.append(records)
            data.append(np.frombuffer(raw, np.uint8))
    pieces, data = np.concatenate(pieces), np.concatenate(data)
    size = pieces["run"].astype(np.int64) + length - 1
    start = np.cumsum(size) - size
    order = np.argsort(pieces["family"], kind="stable")
    pieces, size, start = pieces[order], size[order], start[order]
    # whole families, up to SEARCHED bytes at a time
    last = np.flatnonzero(np.append(pieces["family"][1:] != pieces["family"][:-1], True)[: len(pieces)]) + 1
    total = np.append(0, np.cumsum(size))
    a = 0
    while a < len(pieces):
        fits = last[(last > a) & (total[last] - total[a] <= SEARCHED)]
        b = int(fits[-1] if len(fits) else last[last > a][0])
        chosen = np.concatenate([data[s : s + n] for s, n in zip(start[a:b].tolist(), size[a:b].tolist(), strict=True)])
        out.append(repeated_windows(pieces[a:b], chosen, length))
        a = b
    found = np.concatenate(out)
    return dealt(document_bucket(found["doc"], buckets), found)


def apply_runs(runs: pa.Table, texts: pa.Table, length: int) -> pa.Table:
    """Join the marked runs of one bucket with its documents and take the marked bytes out."""
    found = unpack(runs["packed"].to_pylist(), FOUND)
    data, offsets, docs, checks = documents_of(texts)
    which, row = rows_of(found, docs, checks)
    start = offsets[row] + found["at"][which]
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, start + found["run"][which] + length - 1, -1)
    marked = np.cumsum(change[:-1]) > 0
    spans, kept = [], []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        own = marked[a:b]
        edges = np.flatnonzero(np.diff(own, prepend=False, append=False))
        spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
        kept.append((data[a:b][~own] if len(edges) else data[a:b]).tobytes())
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.table({"doc": texts["id"], "n_bytes": pa.array(np.diff(offsets)), "spans": pa.array(spans, span), "kept": pa.array(kept, pa.binary())})


def remove_repeats(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every document without the bytes covered by strings of ``length`` bytes that also start earlier.

    Returns a row for each row of ``docs``: ``(doc, n_bytes, spans, kept)``, where
    ``spans`` are the removed byte ranges and ``kept`` the remaining bytes, which may end
    within a character. Other columns of ``docs`` are not used.

    A null text counts as empty. A null id sorts before all others. Rows with the same
    id and text are one document and get the same result; different texts under one id
    are compared by the place where a string starts, and equal places do not count as
    earlier. ``length`` must be at least 80.

    Tasks hold the records of about ``bucket_bytes`` of text at a time, however large the
    table is; the result does not depend on it.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    buckets = bucket_count(docs.sparkSession, text_size(docs, text_column), bucket_bytes)
    ident = F.col(f"`{id_column}`").cast("long")
    texts = docs.select(ident.alias("id"), F.coalesce(ident, F.lit(-(2**63))).alias("doc"), F.col(f"`{text_column}`").cast("string").alias("text"))
    picked = texts.select("doc", "text").mapInArrow(lambda batches: pick_windows(batches, length, buckets), f"{PACKED}, repeated binary")
    runs = picked.groupBy("bucket").applyInArrow(lambda table: name_families(table, buckets), PACKED)
    placed = texts.withColumn("bucket", F.pmod("doc", F.lit(buckets)).cast("int")).groupBy("bucket")
    pieces = runs.groupBy("bucket").cogroup(placed).applyInArrow(lambda left, right: cut_runs(left, right, length, buckets), f"{PACKED}, bytes binary")
    marked = pieces.groupBy("bucket").applyInArrow(lambda table: search_families(table, length, buckets), PACKED)
    return marked.groupBy("bucket").cogroup(placed).applyInArrow(lambda left, right: apply_runs(left, right, length), "doc long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary")
