"""Removal of passages that repeat, sentence by sentence.

For every sentence, the shortest runs that begin and that end with it and are long enough to
be telling are hashed. Together they cover each sentence of every longer run. Equal runs of
all documents meet in a shuffle; all but the first mark their sentences, and marked
sentences leave their documents.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.records import BUCKET_BYTES, PACKED, bucket_count, by_bucket, dealt, mix, pack, text_size, unpack, utf8
from logkiln.llm.repeats import RUN, checksums, document_bucket, documents_of, rows_of
from logkiln.llm.words import split_words

#: A sentence ends with its closing marks and the white space after them, or with its line.
SENTENCE_END = re.compile(rb"(?<![.!?])[.!?]++[\"')\]]*+\s+|\n\s*|\xe3\x80\x82\s*")
HASHED = np.dtype([("hash", "u8"), *RUN])
KNOWN = np.dtype(RUN)
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)


def sentence_edges(text: bytes) -> list[int]:
    """Where sentences begin, and the end of the text."""
    edges = [0, *(m.end() for m in SENTENCE_END.finditer(text))]
    return edges if edges[-1] == len(text) and text else [*edges, len(text)]


def powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def sentence_runs(data: np.ndarray, offsets: np.ndarray, sentences: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run: its text, its first sentence, its number of sentences and its hash.

    A run has ``sentences`` sentences and ``words`` words at least. A sentence of twice
    that many words is a run by itself. No run begins with a sentence without words.
    """
    hashes, counts, sizes = [], [], []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        text = data[a:b].tobytes()
        edges = sentence_edges(text)
        parts = [split_words(text[x:y].lower()) for x, y in zip(edges[:-1], edges[1:], strict=True)]
        hashes.extend(map(hash_words, parts))
        counts.extend(map(len, parts))
        sizes.append(len(parts))
    n = len(counts)
    counts = np.array(counts, np.int64)
    first = np.cumsum([0, *sizes])
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(n)
    total = np.append(0, np.cumsum(counts))
    end = np.maximum(np.searchsorted(total, total[:-1] + words), place + sentences)
    onward = (end <= first[text + 1]) & (counts > 0)
    begin = np.minimum(np.searchsorted(total, total[1:] - words, side="right") - 1, place + 1 - sentences)
    begin = np.where(begin < 0, -1, np.maximum.accumulate(np.where(counts > 0, place, -1))[begin])
    back = begin >= first[text]
    alone = counts >= 2 * words
    runs = np.concatenate([place[onward] * (n + 1) + end[onward], begin[back] * (n + 1) + place[back] + 1, place[alone] * (n + 1) + place[alone] + 1])
    begin, end = np.divmod(np.unique(runs), n + 1)
    text = text[begin]
    values = mix(np.array(hashes, np.uint64)) * powers(FACTOR, n)
    summed = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
    run_hash = mix((summed[end] - summed[begin]) * powers(INVERSE, n)[begin] + (end - begin).astype(np.uint64))
    return text, begin - first[text], end - begin, run_hash


def hash_words(words: list[bytes]) -> int:
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(b" ".join(words))


def split_later(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first run of each hash, by document and place, and all that start later."""
    found = found[np.lexsort([found[x] for x in ("check", "at", "doc", "hash")])]
    group = np.append(True, found["hash"][1:] != found["hash"][:-1])[: len(found)]
    begin = np.flatnonzero(group)[np.cumsum(group) - 1]
    later = (found["doc"] != found["doc"][begin]) | (found["at"] != found["at"][begin])
    return found[~later], found[later]


def known(runs: np.ndarray) -> np.ndarray:
    out = np.empty(len(runs), KNOWN)
    for name, _ in RUN:
        out[name] = runs[name]
    return out


def remove_repeated_passages(docs: DataFrame, sentences: int = 2, words: int = 12, id_column: str = "doc_id", text_column: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every document without the sentences of passages that occur earlier.

    Returns ``(doc, n_sentences, n_removed, text)`` for each row of ``docs``, where
    ``n_removed`` counts sentences. Earlier means in a document with a smaller id, or
    earlier in the same one; case and the kind of white space do not matter. Passages
    shorter than ``sentences`` sentences or ``words`` words stay; in scripts written
    without spaces, each character counts as a word.

    A null text counts as empty and comes back empty; a null id sorts before all others.
    Rows with the same id and text are one document and get the same result. Other
    columns of ``docs`` are not used.

    Tasks hold the records of about ``bucket_bytes`` of text at a time, however large the
    table is; the result does not depend on it.
    """
    buckets = bucket_count(docs.sparkSession, text_size(docs, text_column), bucket_bytes)
    ident = F.col(f"`{id_column}`").cast("long")
    texts = docs.select(ident.alias("id"), F.coalesce(ident, F.lit(-(2**63))).alias("doc"), F.col(f"`{text_column}`").cast("string").alias("text"))

    def hash_runs(batches):
        for batch in batches:
            data, offsets = utf8(batch["text"])
            text, at, run, hashes = sentence_runs(data, offsets, sentences, words)
            found = np.empty(len(text), HASHED)
            found["hash"], found["at"], found["run"] = hashes, at, run
            found["doc"] = batch["doc"].to_numpy()[text]
            found["check"] = checksums(data, offsets)[text]
            first, later = split_later(found)  # what repeats within the batch needs no other document
            used, first, edges = by_bucket((first["hash"] % np.uint64(buckets)).astype(np.int32), first)
            rows = [(k, pack(first[a:b]), None) for k, a, b in zip(used.tolist(), edges[:-1], edges[1:], strict=True)]
            if len(later):
                rows.append((int(later["doc"][0] % buckets), None, pack(known(later))))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["bucket", "packed", "later"])

    def compare(table):
        _, later = split_later(unpack((x for x in table["packed"].to_pylist() if x is not None), HASHED))
        later = np.concatenate([known(later), unpack((x for x in table["later"].to_pylist() if x is not None), KNOWN)])
        return dealt(document_bucket(later["doc"], buckets), later)

    def remove(runs, own):
        found = unpack(runs["packed"].to_pylist(), KNOWN)
        data, offsets, ids, checks = documents_of(own)
        which, row = rows_of(found, ids, checks)
        edges = np.searchsorted(row, np.arange(len(ids) + 1))
        total, removed, kept = [], [], []
        for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            text = data[a:b].tobytes()
            cuts = sentence_edges(text)
            gone = np.zeros(len(cuts), np.int32)
            mine = found[which[edges[k] : edges[k + 1]]]
            np.add.at(gone, mine["at"], 1)
            np.add.at(gone, mine["at"] + mine["run"], -1)
            gone = np.cumsum(gone[:-1]) > 0
            total.append(len(cuts) - 1 if text else 0)
            removed.append(int(gone.sum()))
            kept.append(b"".join(text[x:y] for x, y, out in zip(cuts[:-1], cuts[1:], gone.tolist(), strict=True) if not out) if gone.any() else text)
        return pa.table({"doc": own["id"], "n_sentences": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.binary()).cast(pa.string())})

    hashed = texts.select("doc", "text").mapInArrow(hash_runs, f"{PACKED}, later binary")
    later = hashed.groupBy("bucket").applyInArrow(lambda table: compare(table), PACKED)
    placed = texts.withColumn("bucket", F.pmod("doc", F.lit(buckets)).cast("int")).groupBy("bucket")
    return later.groupBy("bucket").cogroup(placed).applyInArrow(lambda left, right: remove(left, right), "doc long, n_sentences long, n_removed long, text string")
