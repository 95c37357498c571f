"""Groups of suffixes that share a long prefix, found on a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text``, sorted by their first ``depth`` symbols.

    Prefix doubling: the ranks of two neighbouring stretches give the rank of both
    together. Ranks and position share one 64-bit number while they fit, as plain
    numbers sort fastest.
    """
    n = len(text)
    position_bits = max(1, (n - 1).bit_length())
    used = np.unique(text)
    code = np.zeros(int(used[-1]) + 1, np.uint64)
    code[used] = np.arange(len(used))
    rank, width = code[text], 1
    while True:
        bits = max(1, int(rank.max()).bit_length())
        step = min(width, depth - width)
        ahead = np.zeros(n, np.uint64)
        ahead[: n - step] = rank[step:]
        if 2 * bits + position_bits <= 64:
            joint = (rank << np.uint64(bits)) | ahead
            if width + step < depth and 4 * bits + position_bits <= 64:
                rank, width = joint, width + step
                continue
            key = np.sort((joint << np.uint64(position_bits)) | np.arange(n, dtype=np.uint64))
            order = (key & np.uint64((1 << position_bits) - 1)).astype(np.int64)
            key >>= np.uint64(position_bits)
            new = key[1:] != key[:-1]
        else:
            order = np.lexsort((ahead, rank))
            new = (np.diff(rank[order]) != 0) | (np.diff(ahead[order]) != 0)
        width += step
        if width >= depth:
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.concatenate([[0], np.cumsum(new)])


def prefix_groups(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Mark where, in the sorted suffixes, the prefix shared with the one before is under ``depth`` symbols.

    Breadth-first backward extension: level by level, each interval of suffixes that
    begin with a string w is extended to the intervals of cw for every symbol c before
    it. The end of an interval met for the first time at level l is a place where
    neighbours share exactly l symbols, so shared lengths come out in increasing order
    and the search stops at ``depth``: places not met by then share that much or more.
    Symbol 0 separates texts and is never extended over, so suffixes that reach a
    separator within ``depth`` symbols may stay in the group that follows them.
    """
    n = len(text)
    before = text[order - 1]  # the Burrows-Wheeler transform
    source = np.argsort(before, kind="stable").astype(np.int32)
    target = np.empty(n, np.int32)
    target[source] = np.arange(n, dtype=np.int32)
    # the next and the previous row with the same symbol before it
    same = before[source][1:] == before[source][:-1]
    following, previous = np.full(n, n, np.int32), np.full(n, -1, np.int32)
    following[source[:-1][same]] = source[1:][same]
    previous[source[1:][same]] = source[:-1][same]
    inside = before != 0

    met = np.zeros(n + 1, bool)
    met[0] = met[n] = True
    low, high = np.array([0]), np.array([n - 1])
    for _ in range(depth):
        if not len(low):
            break
        size = high - low + 1
        rows = np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)
        last = inside[rows] & (following[rows] > np.repeat(high, size))
        first = inside[rows] & (previous[rows] < np.repeat(low, size))
        # extended intervals do not overlap, so sorted ends match sorted beginnings
        high, low = np.sort(target[rows[last]]).astype(np.int64), np.sort(target[rows[first]]).astype(np.int64)
        new = ~met[high + 1]
        high, low = high[new], low[new]
        met[high + 1] = True
    return met[:-1]
