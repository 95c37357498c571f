"""Token counts of texts by greedy longest match, without building any token.

A trie of the vocabulary is read once over each word. Where the trie has no further
branch, a failure link leads to the state in which reading goes on, and the number of
tokens that are complete by then is known beforehand. So a word takes time in proportion
to its length, however its tokens overlap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.words import SPLIT_PATTERN, coded_words, read_ranks


class Matcher:
    """Counts the longest-match tokens of a word; every single byte must be a token."""

    def __init__(self, vocabulary):
        self.next: list[dict[int, int]] = [{}]
        whole = [False]  # whether the string of a state is a token
        for token in vocabulary:
            state = 0
            for byte in token:
                if byte not in self.next[state]:
                    self.next[state][byte] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                state = self.next[state][byte]
            whole[state] = True
        if len(self.next[0]) < 256 or not all(whole[state] for state in self.next[0].values()):
            raise ValueError("the vocabulary lacks single bytes")
        # From a state, what follows its longest token is left; popped counts the tokens complete by then.
        self.link, self.popped = [0] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, state in self.next[parent].items():
                    below.append(state)
                    if whole[state]:
                        self.popped[state] = 1
                    else:  # leave the parent's tokens behind and read this byte from there
                        self.link[state], more = self.step(self.link[parent], byte)
                        self.popped[state] = self.popped[parent] + more
            level = below

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """The state after ``byte``, and how many tokens are complete on the way."""
        popped = 0
        while byte not in self.next[state]:
            popped += self.popped[state]
            state = self.link[state]
        return self.next[state][byte], popped

    def count(self, word: bytes) -> int:
        follow, link, popped = self.next, self.link, self.popped
        state = total = 0
        for byte in word:
            while byte not in follow[state]:
                total += popped[state]
                state = link[state]
            state = follow[state][byte]
        while state:
            total += popped[state]
            state = link[state]
        return total


def count_tokens(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc, n_bytes, n_words, n_tokens)`` of every text.

    Tokens are the longest matches from the left within each match of ``pattern``, with
    the tokens of a .tiktoken rank file as vocabulary. Returns a row for each row of
    ``docs``; null and empty texts count zero. Other columns of ``docs`` are not used.
    Each task counts the distinct words of a batch once.
    """
    matcher = docs.sparkSession.sparkContext.broadcast(Matcher(read_ranks(ranks_path)))  # as large as the vocabulary

    def count(batches):
        of = matcher.value.count
        for batch in batches:
            words, codes, edges = coded_words(batch["text"].to_pylist(), pattern)
            raw = [word.encode() for word in words]
            sums = [np.append(0, np.cumsum(np.fromiter(map(f, raw), np.int64, len(raw))[codes]))[edges] for f in (len, of)]
            yield pa.RecordBatch.from_arrays([batch["doc"], *(pa.array(np.diff(x)) for x in (sums[0], edges, sums[1]))], ["doc", "n_bytes", "n_words", "n_tokens"])

    columns = F.col(f"`{id_column}`").cast("long").alias("doc"), F.col(f"`{text_column}`").cast("string").alias("text")
    return docs.select(*columns).mapInArrow(count, "doc long, n_bytes long, n_words long, n_tokens long")
