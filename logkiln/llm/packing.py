"""Packing of token ids into rows of one fixed length, for training.

Documents are tokenised and packed best fit decreasing: from the longest down, each goes
to the row with the least room that still holds it. Documents longer than a row are
first split; nothing is cut off. Every row comes with the edges of its segments and with
the places in their documents where they begin.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.words import SPLIT_PATTERN, encoder, read_ranks

POOL_TOKENS = 1 << 23  # packed together; a task holds no more than this and one document


class Rooms:
    """Rows by the room they have left, in a segment tree over all amounts of room."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.any = bytearray(2 * self.size)  # whether a node has a row below it
        self.rows = [[] for _ in range(length + 1)]

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        node = room + self.size
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """A row with the least room of ``need`` or more, and that room."""
        node = need + self.size
        if not self.any[node]:
            while node & 1 or not self.any[node + 1]:  # up to the first subtree on the right with a row
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.size:
                node = 2 * node + (not self.any[2 * node])
        room = node - self.size
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.any[node] = 0
            while node > 1 and not self.any[node ^ 1]:
                node >>= 1
                self.any[node] = 0
        return row, room


def best_fit_decreasing(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of piece numbers, each row within ``length``; no piece is longer than that."""
    rooms, rows = Rooms(length), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        row, room = rooms.take(size) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > size:
            rooms.put(row, room - size)
    return rows


OUT = "tokens binary, cu_seqlens array<int>, docs array<long>, position_resets array<int>"


def packed_rows(docs: list, tokens: list[np.ndarray], length: int, padding: int) -> pa.RecordBatch:
    """Pack whole documents, splitting those over ``length``, into as few rows as best fit finds."""
    pieces = [(k, at) for k, own in enumerate(tokens) for at in range(0, len(own), length)]
    sizes = np.array([min(length, len(tokens[k]) - at) for k, at in pieces], np.int64)
    rows = best_fit_decreasing(sizes, length)
    matrix = np.full((len(rows), length), padding, tokens[0].dtype if tokens else np.uint32)
    out = {"tokens": [], "cu_seqlens": [], "docs": [], "position_resets": []}
    for line, row in zip(matrix, rows, strict=True):
        edges = np.append(0, np.cumsum(sizes[row]))
        for piece, a, b in zip(row, edges[:-1], edges[1:], strict=True):
            k, at = pieces[piece]
            line[a:b] = tokens[k][at : at + b - a]
        out["tokens"].append(line.tobytes())
        out["cu_seqlens"].append(edges)
        out["docs"].append([docs[pieces[piece][0]] for piece in row])
        out["position_resets"].append([pieces[piece][1] for piece in row])
    kinds = pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(out.values(), kinds, strict=True)], list(out))


def pack_texts(docs: DataFrame, ranks_path: str, length: int = 2048, pattern: str = SPLIT_PATTERN, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows of ``length`` token ids that hold every token of every text once.

    Returns one row for each packed row:

    - ``tokens``: the ids as little-endian numbers of two bytes, or of four if the
      vocabulary has over 65,535 tokens; room left at the end holds the first unused id.
    - ``cu_seqlens``: where segments begin, and the end of the last: attention stays
      between neighbours in this list.
    - ``docs``: the document of each segment.
    - ``position_resets``: the place in its document where each segment begins; positions
      count on from there. Zero for all but the later parts of a split document.

    Each task packs pools of some millions of tokens, so no shuffle is needed and memory
    does not grow with the input. Null and empty texts have no tokens and no segment.
    Repeated rows are packed as often as they occur. Other columns are not used.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))  # as large as the vocabulary

    def pack(batches):
        encoding = encoder(ranks.value, pattern)
        padding = encoding.n_vocab
        kind = np.uint16 if padding < 2**16 else np.uint32
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"], strict=True):
                own = encoding.encode_to_numpy(text.as_py() or "", disallowed_special=()).astype(kind)
                if held and held + len(own) > POOL_TOKENS:
                    yield packed_rows(ids, tokens, length, padding)
                    ids, tokens, held = [], [], 0
                ids.append(doc)
                tokens.append(own)
                held += len(own)
        yield packed_rows(ids, tokens, length, padding)

    columns = F.col(f"`{id_column}`").cast("long").alias("doc"), F.col(f"`{text_column}`").cast("string").alias("text")
    return docs.select(*columns).mapInArrow(pack, OUT)
