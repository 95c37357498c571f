"""Texts with a part moved to the end, so that a model learns to fill in the middle.

Where to cut is given in characters or words, but texts are bytes. A wavelet matrix over
the class of each byte answers how many bytes of a class stand before any place. Such ranks
add up to the number of characters or words before it, and bisection on them finds both
cuts, for all texts of a batch at once.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.llm.records import portions, utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WITHIN, SPACE, FIRST, LATER = range(4)  # within a character; white space; the first character of a word; a later one
#: The classes of byte that begin a unit.
UNITS = {"characters": (SPACE, FIRST, LATER), "words": (FIRST,)}


class Bits:
    """A row of bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(np.uint64)
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones
        self.zeros = len(bits) - int(ones.sum())

    def rank(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """A sequence of small numbers that can tell how many of a number stand before any place."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit) & 1 == 1
            self.levels.append((bit, Bits(ones)))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, value: int, place: np.ndarray) -> np.ndarray:
        begin, end = np.zeros(1, np.int64), place
        for bit, level in self.levels:
            if value >> bit & 1:
                begin, end = level.zeros + level.rank(begin), level.zeros + level.rank(end)
            else:
                begin, end = begin - level.rank(begin), end - level.rank(end)
        return end - begin


def classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of each byte of some UTF-8 texts that stand end to end."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    within = (data & 0xC0) == 0x80
    after_space = np.append(True, space[:-1])[: len(data)]
    after_space[starts[starts < len(data)]] = True
    return np.where(within, WITHIN, np.where(space, SPACE, np.where(after_space, FIRST, LATER))).astype(np.uint8)


class Units:
    """The characters or words of some UTF-8 texts that stand end to end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, unit: str):
        self.matrix, self.begin, self.end = WaveletMatrix(classes(data, offsets[:-1]), 2), offsets[:-1], offsets[1:]
        self.kinds = UNITS[unit]
        self.earlier = self.before(self.begin)
        self.counts = self.before(self.end) - self.earlier

    def before(self, place: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(kind, place) for kind in self.kinds)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """The places where each text has had so many units, just before the next one."""
        low, high = self.begin.copy(), self.end.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self.before(middle) - self.earlier <= units
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def draws(ident: Column, seed: int) -> Column:
    """Four numbers below 2**32 that depend on the seed and the id alone; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(ident.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20, unit: str = "characters", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc, n, form, prefix, middle, output)``: each text in the form in which a model reads it.

    Two random cuts, each as likely after any number of units, part a text into prefix,
    middle and suffix. Of these texts ``suffix_first_percent`` put the suffix first (form
    ``spm``), the others the prefix (``psm``), and all end with the middle. Empty and null
    texts, those with a marker in them and ``plain_percent`` of the others stay as they are
    (``plain``; ``prefix`` and ``middle``, the units in these parts, are null). ``n`` counts
    the units of the text. Words are parted by white space, which belongs to the word before
    it. The forms of a text depend on its id and the seed, so rows with one id are cut alike.
    """
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]

    def rewrite(batches):
        for batch in portions(batches):
            data, offsets = utf8(batch["text"])
            units = Units(data, offsets, unit)
            one, two, plain, first = np.array(batch["draws"].flatten()).reshape(-1, 4).T
            ends = np.sort([one % (units.counts + 1), two % (units.counts + 1)], axis=0)
            cuts = [units.cut(end) for end in ends]
            forms, outputs = [], []
            for begin, a, b, end, stays, swaps in zip(offsets[:-1], *cuts, offsets[1:], plain % 100 >= 100 - plain_percent, first % 100 < suffix_first_percent, strict=True):
                text = data[begin:end].tobytes()
                prefix, middle, suffix = text[: a - begin], text[a - begin : b - begin], text[b - begin :]
                forms.append("plain" if not text or stays or any(mark in text for mark in marks) else "spm" if swaps else "psm")
                outputs.append({"plain": [text], "psm": [marks[0], prefix, marks[1], suffix, marks[2], middle], "spm": [marks[1], suffix, marks[0], prefix, marks[2], middle]}[forms[-1]])
            is_plain = np.array([form == "plain" for form in forms], bool)
            sizes = [pa.array(size, pa.int64(), mask=is_plain) for size in (ends[0], ends[1] - ends[0])]
            columns = [batch["doc"], pa.array(units.counts), pa.array(forms, pa.string()), *sizes, pa.array([b"".join(parts) for parts in outputs], pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "form", "prefix", "middle", "output"])

    ident = F.col(f"`{id_column}`")
    texts = docs.select(ident.cast("long").alias("doc"), F.col(f"`{text_column}`").cast("string").alias("text"), draws(ident, seed).alias("draws"))
    return texts.mapInArrow(rewrite, "doc long, n long, form string, prefix long, middle long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    parts = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))), -1)
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)
