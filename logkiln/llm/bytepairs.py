"""Byte-level BPE: every distinct word of the corpus is encoded once.

Tasks split their texts into words and keep them as positions in a list of distinct
words. The lists are shuffled by word, so that equal words of all texts meet and are
encoded together; their ids return to the lists they came from, and each text is put
together again by position.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.records import BUCKET_BYTES, bucket_count, portions, text_size
from logkiln.llm.words import SPLIT_PATTERN, coded_words, encoder, read_ranks
from logkiln.session import shared_dir

BYTES_AT_ONCE = 1 << 25
WHOLE = r"[\s\S]+"


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers by byte planes, compressed; small numbers leave their upper planes empty."""
    planes = numbers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def spread(squeezed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(squeezed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def ragged(values: np.ndarray, edges: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` between these edges, in the order picked."""
    size = edges[picked + 1] - edges[picked]
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(edges[picked] - (ends - size), size)]


def split_texts(batches, pattern: str):
    """A row for each portion: its documents, the number of words of each, and all words by their place in the list."""
    task = TaskContext.get().partitionId()
    for number, batch in enumerate(portions(batches, most=BYTES_AT_ONCE)):
        words, codes, edges = coded_words((text.as_py() for text in batch["text"]), pattern)
        times = np.bincount(codes, minlength=len(words))
        often, once = np.flatnonzero(times > 1), np.flatnonzero(times <= 1)
        # frequent words get small numbers, and alphabetical order compresses the others
        common = np.concatenate([often[np.argsort(-times[often])], np.array(sorted(once.tolist(), key=words.__getitem__), np.int64)])
        place = np.empty(len(words), np.int32)
        place[common] = np.arange(len(words))
        raw = [words[k].encode() for k in common.tolist()]
        np.take(place, codes, out=codes)
        row = {"portion": task << 32 | number, "docs": batch["doc"].to_pylist(), "sizes": np.diff(edges), "codes": squeeze(codes), "lengths": squeeze(np.fromiter(map(len, raw), np.int64, len(raw))), "words": zstandard.compress(b"".join(raw), 1)}
        yield pa.RecordBatch.from_arrays([pa.array([row[x]], t) for x, t in (("portion", pa.int64()), ("docs", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("codes", pa.binary()), ("lengths", pa.binary()), ("words", pa.binary()))], list(row))


def cut(raw: bytes, lengths: np.ndarray) -> list[bytes]:
    ends = np.cumsum(lengths)
    return [raw[a:b] for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]


def deal_words(batches, buckets: int):
    """The distinct words of each portion, by bucket, with their places in its list."""
    for batch in batches:
        for portion, lengths, words in zip(*(batch[x].to_pylist() for x in ("portion", "lengths", "words")), strict=True):
            lengths, raw = spread(lengths).astype(np.int64), zstandard.decompress(words)
            words = cut(raw, lengths)
            bucket = np.fromiter(map(crc32, words), np.int64, len(words)) % buckets
            order = np.argsort(bucket, kind="stable")
            used, at = np.unique(bucket[order], return_index=True)
            for k, places in zip(used.tolist(), np.split(order, at[1:]), strict=True) if len(order) else ():
                blob = zstandard.compress(b"".join([words[x] for x in places.tolist()]), 1)
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([portion]), *(pa.array([x], pa.binary()) for x in (squeeze(np.diff(places, prepend=0)), squeeze(lengths[places]), blob))], ["bucket", "portion", "places", "lengths", "words"])


def encode_words(table: pa.Table, ranks: dict[bytes, int]) -> pa.Table:
    """Encode each distinct word of one bucket once and send its ids to all portions that have it."""
    encode = encoder(ranks, WHOLE).encode_ordinary
    asked = [cut(zstandard.decompress(raw), spread(lengths).astype(np.int64)) for raw, lengths in zip(table["words"].to_pylist(), table["lengths"].to_pylist(), strict=True)]
    ids = {word: encode(word.decode()) for word in set().union(*asked)}
    sizes, tokens = [], []
    for words in asked:
        found = [ids[word] for word in words]
        sizes.append(squeeze(np.fromiter(map(len, found), np.int64, len(found))))
        tokens.append(squeeze(np.fromiter((x for own in found for x in own), np.int64)))
    return pa.table({"portion": table["portion"], "places": table["places"], "sizes": pa.array(sizes, pa.binary()), "tokens": pa.array(tokens, pa.binary())})


def join_ids(encoded: pa.Table, texts: pa.Table) -> pa.Table:
    """The token ids of each text of one portion, from the ids of its distinct words."""
    places = np.concatenate([np.empty(0, np.int64), *(np.cumsum(spread(x), dtype=np.int64) for x in encoded["places"].to_pylist())])
    edges = np.cumsum(np.concatenate([np.zeros(1, np.uint32), *map(spread, encoded["sizes"].to_pylist())]), dtype=np.int64)
    tokens = np.concatenate([np.empty(0, np.uint32), *map(spread, encoded["tokens"].to_pylist())]).astype(np.int32)
    where = np.empty(len(places), np.int32)
    where[places] = np.arange(len(places))
    words = where[spread(texts["codes"][0].as_py())]
    begin = np.append(0, np.cumsum(texts["sizes"][0].values.to_numpy()))
    ends = np.append(0, np.cumsum(edges[words + 1] - edges[words]))[begin]
    flat = np.empty(ends[-1], np.int32)
    for k in range(len(begin) - 1):
        flat[ends[k] : ends[k + 1]] = ragged(tokens, edges, words[begin[k] : begin[k + 1]])
    return pa.table({"doc": texts["docs"].combine_chunks().flatten(), "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))})


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_column: str = "doc_id", text_column: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``(doc, ids)``: the token ids of every text, for a byte-level vocabulary in a .tiktoken rank file.

    Each match of ``pattern`` is encoded by itself; strings that look like special tokens
    are ordinary text. Returns a row for each row of ``docs``, repeated rows included; a
    null or empty text has no ids. Other columns of ``docs`` are not used.

    Tasks hold the words of about ``bucket_bytes`` of text at a time, however large the
    table is; the result does not depend on it.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    buckets = bucket_count(spark, text_size(docs, text_column), bucket_bytes)
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))  # as large as the vocabulary
    columns = F.col(f"`{id_column}`").cast("long").alias("doc"), F.col(f"`{text_column}`").cast("string").alias("text")
    split = docs.select(*columns).mapInArrow(lambda batches: split_texts(batches, pattern), "portion long, docs array<long>, sizes array<int>, codes binary, lengths binary, words binary").checkpoint()
    words = split.select("portion", "lengths", "words").mapInArrow(lambda batches: deal_words(batches, buckets), "bucket int, portion long, places binary, lengths binary, words binary")
    encoded = words.groupBy("bucket").applyInArrow(lambda table: encode_words(table, ranks.value), "portion long, places binary, sizes binary, tokens binary")
    texts = split.select("portion", "docs", "sizes", "codes")
    return encoded.groupBy("portion").cogroup(texts.groupBy("portion")).applyInArrow(lambda left, right: join_ids(left, right), "doc long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes of the tokens in ``ids_column``, end to end.

    The bytes need not be valid UTF-8, as ids may end within a character. Null ids give
    no bytes; ids that the vocabulary lacks are an error.
    """
    ranks = read_ranks(ranks_path)
    token = [b""] * (max(ranks.values()) + 1)
    for own, rank in ranks.items():
        token[rank] = own
    table = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(token), np.uint8), np.cumsum([0, *map(len, token)])))

    def decode(batches):
        raw, edges = table.value
        for batch in batches:
            decoded = [ragged(raw, edges, ids.values.to_numpy()).tobytes() if ids.is_valid else b"" for ids in batch[ids_column]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in encoded.schema]
    return encoded.mapInArrow(decode, ", ".join([*fields, "decoded binary"]))
