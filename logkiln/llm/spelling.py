"""Spelling variants: rare words that differ by one letter from a much more frequent one.

Every word that one letter inserted, deleted or replaced could make of another is generated
as a hash only and looked up in Bloom filters of the vocabulary, one for each word length.
The few that pass become words again and meet the vocabulary in a join, which also removes
what the filters let through by mistake.
"""

from __future__ import annotations

import re
from collections import Counter
from math import ceil, log2, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.llm.records import mix, portions, utf8
from logkiln.session import checkpointed

#: A run of letters of Western European languages; all are one byte in Latin-1.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
BASE = 0x9E3779B97F4A7C15
BACK = pow(BASE, -1, 2**64)
BITS_SET = 5  # by each word, in one block of 64 bits
LETTERS_AT_ONCE = 1 << 19


def count_words(docs: DataFrame, least_letters: int = 7, least_count: int = 2, text_column: str = "text") -> DataFrame:
    """``(word, n)``: the runs of at least ``least_letters`` letters in all texts, A to Z in lower case, that occur ``least_count`` times."""

    def count(batches):
        for batch in portions(batches):
            data, offsets = utf8(batch["text"])
            seen = Counter()
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                seen.update(RUN.findall(data[a:b].tobytes().lower().decode(errors="replace")))
            words = [word for word in seen if len(word) >= least_letters]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([seen[word] for word in words], pa.int64())], ["word", "n"])

    texts = docs.select(F.col(f"`{text_column}`").cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Letters:
    """The letters of some words end to end, and a hash of each word that can be changed letter by letter."""

    def __init__(self, words: list[str]):
        self.data = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        self.size = np.fromiter(map(len, words), np.int64, len(words))
        self.start = np.cumsum(self.size) - self.size
        self.word = np.repeat(np.arange(len(words)), self.size)
        self.place = np.arange(len(self.data)) - self.start[self.word]
        powers = np.full(int(self.size.max(initial=0)) + 1, BASE, np.uint64)
        powers[0] = 1
        self.power = np.cumprod(powers)[self.place]
        self.sums = np.append(np.uint64(0), np.cumsum(self.data * self.power))
        self.hash = self.sums[self.start + self.size] - self.sums[self.start]

    def without(self) -> tuple[np.ndarray, np.ndarray]:
        """The letters to leave out, one of each run of equal ones, and the hash of the word without each."""
        at = np.flatnonzero((self.place == 0) | (self.data != np.append(np.uint8(0), self.data[:-1])[: len(self.data)]))
        before = self.sums[at] - self.sums[self.start[self.word[at]]]
        after = self.hash[self.word[at]] - before - self.data[at] * self.power[at]
        return at, before + after * np.uint64(BACK)

    def replaced(self, letter: int) -> tuple[np.ndarray, np.ndarray]:
        """The letters that come before ``letter``, and the hash of the word with ``letter`` instead of each."""
        at = np.flatnonzero(self.data < letter)
        return at, self.hash[self.word[at]] + (np.uint64(letter) - self.data[at]) * self.power[at]


def bits_of(mixed: np.ndarray) -> np.ndarray:
    """The bits that a word sets in its block."""
    bits = np.zeros(len(mixed), np.uint64)
    for k in range(BITS_SET):
        bits |= np.uint64(1) << ((mixed >> np.uint64(6 * k)) & np.uint64(63))
    return bits


class Filters:
    """A Bloom filter of 64-bit blocks for the words of each length, end to end in one array."""

    def __init__(self, words_by_length: dict[int, int], most_bytes: int):
        lengths = sorted(words_by_length)
        blocks = np.array([1 << ceil(log2(max(words_by_length[n] / 2, 1))) for n in lengths], np.int64)
        while blocks.sum() * 8 > most_bytes and blocks.max() > 1:
            blocks = np.maximum(blocks // 2, 1)
        self.lengths, self.blocks, self.start = np.array(lengths, np.int64), blocks, np.cumsum(blocks) - blocks
        self.filled = np.zeros(int(blocks.sum()), np.uint64)

    def block(self, mixed: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The block of each word, or -1 if no word has its length."""
        if not len(self.lengths):
            return np.full(len(mixed), -1)
        shard = np.minimum(np.searchsorted(self.lengths, length), len(self.lengths) - 1)
        within = (mixed >> np.uint64(32)).astype(np.int64) & (self.blocks[shard] - 1)
        return np.where(self.lengths[shard] == length, self.start[shard] + within, -1)

    def may_hold(self, hashes: np.ndarray, length: np.ndarray) -> np.ndarray:
        mixed = mix(hashes)
        block, bits = self.block(mixed, length), bits_of(mixed)
        return (block >= 0) & (self.filled[block] & bits == bits) if len(self.filled) else np.zeros(len(hashes), bool)


def vocabulary_filters(words: DataFrame, most_bytes: int) -> Filters:
    """Filters of all ``words(word)``; beyond ``most_bytes`` they let more through but do not grow."""
    filters = Filters({row["size"]: row["count"] for row in words.groupBy(F.length("word").alias("size")).count().collect()}, most_bytes)

    def place(batches):
        for batch in batches:
            letters = Letters(batch["word"].to_pylist())
            mixed = mix(letters.hash)
            yield pa.RecordBatch.from_arrays([pa.array(filters.block(mixed, letters.size)), pa.array(bits_of(mixed).view(np.int64))], ["block", "bits"])

    placed = words.select("word").mapInArrow(place, "block long, bits long").groupBy("block").agg(F.expr("bit_or(bits)").alias("bits")).toArrow()
    filled = filters.filled.copy()
    filled[placed["block"].to_numpy()] = placed["bits"].to_numpy().view(np.uint64)
    filters.filled = filled
    return filters


def neighbours(words: DataFrame, most_bytes: int = 1 << 25) -> DataFrame:
    """``(word, n, near, near_n)``: every two of ``words(word, n)`` that differ by one letter inserted, deleted or replaced, both ways round.

    Words are distinct and of Latin-1 letters. The filters take ``most_bytes`` at most in
    every task, whatever the size of the vocabulary.
    """
    shared = words.sparkSession.sparkContext.broadcast(vocabulary_filters(words, most_bytes))
    alphabet = sorted(ord(row[0]) for row in words.select(F.explode(F.split("word", ""))).distinct().collect() if row[0])

    def look_up(batch: pa.RecordBatch):
        words, counts = batch["word"].to_pylist(), batch["n"].to_numpy()
        letters = Letters(words)
        found = []
        at, hashes = letters.without()
        at = at[shared.value.may_hold(hashes, letters.size[letters.word[at]] - 1)]
        found.append((at, [words[w][:k] + words[w][k + 1 :] for w, k in zip(letters.word[at], letters.place[at], strict=True)]))
        for letter in alphabet:
            at, hashes = letters.replaced(letter)
            at = at[shared.value.may_hold(hashes, letters.size[letters.word[at]])]
            found.append((at, [words[w][:k] + chr(letter) + words[w][k + 1 :] for w, k in zip(letters.word[at], letters.place[at], strict=True)]))
        word = letters.word[np.concatenate([at for at, _ in found])]
        near = [made for _, all_made in found for made in all_made]
        return pa.RecordBatch.from_arrays([batch["word"].take(pa.array(word)), pa.array(counts[word]), pa.array(near, pa.string())], ["word", "n", "near"])

    def probe(batches):
        for batch in portions(batches, "word", LETTERS_AT_ONCE):
            yield look_up(batch)

    # a pair is generated once, from the longer word or the one with the smaller letter
    met = words.select("word", "n").mapInArrow(probe, "word string, n long, near string").join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    ways = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return met.select(F.inline(ways))


def follow(forms: DataFrame, most_steps: int) -> DataFrame:
    """``(word, root)``: where each word of ``forms(word, form)`` leads in up to ``most_steps`` steps; the steps covered double each time."""
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(most_steps, 1)))):
        reached = checkpointed(reached)
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return reached


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, dominance: int = 10, text_column: str = "text") -> DataFrame:
    """``(word, form, root, n, n_near, form_n)``: each word of the texts with the word that it is a variant of.

    Words are runs of Latin letters, A to Z in lower case, with ``least_letters`` letters that
    occur ``least_count`` times in all texts. Two are near if one letter inserted, deleted or
    replaced makes one of the other. The ``form`` of a word is its most frequent near word
    (ties: the first in code-point order) if that is ``dominance`` times as frequent, else
    null; ``root`` is where forms lead in the end, the word itself if it has none.
    ``n_near`` counts near words. Null and empty texts have no words; repeated rows count
    again; other columns are not used.
    """
    if dominance < 2:
        raise ValueError("dominance must be 2 or more")
    words = checkpointed(count_words(docs, least_letters, least_count, text_column))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = neighbours(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.n") >= dominance * F.col("n")
    near = checkpointed(near.select("word", "n_near", F.when(leads, F.col("best.word")).alias("form"), F.when(leads, -F.col("best.n")).alias("form_n")))
    most = words.agg(F.max("n")).first()[0] or least_count  # each step leads to a word ``dominance`` times as frequent
    roots = follow(near.where("form is not null"), int(log10(most) / log10(dominance)) + 1)
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
