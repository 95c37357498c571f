"""Pre-tokens: the words, numbers, marks and spaces that byte-level tokenizers encode one by one."""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from itertools import count

import numpy as np

#: The split pattern that belongs to the byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A first byte that characters of scripts written without spaces have, and few others.
WIDE = re.compile(rb"[\xe0\xe1\xe3-\xe9\xef\xf0]")
#: Punctuation and the space of Chinese and Japanese texts.
WIDE_MARKS = "".join(map(chr, [*range(0x3000, 0x3005), *range(0x3008, 0x3040), *range(0xFF01, 0xFF10), *range(0xFF1A, 0xFF21), *range(0xFF3B, 0xFF41), *range(0xFF5B, 0xFF66)]))
#: A character of the Thai, Lao, Tibetan, Burmese, Khmer, Japanese or Chinese script, with the marks after it.
UNSPACED = re.compile(f"[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff][{re.escape(WIDE_MARKS)}]*+")


def spaced(text: bytes) -> bytes:
    """The text with spaces between characters of scripts written without them."""
    if WIDE.search(text):
        text = UNSPACED.sub(r" \g<0> ", text.decode(errors="surrogateescape")).encode(errors="surrogateescape")
    return text


def split_words(text: bytes) -> list[bytes]:
    """The words between white space; in scripts written without spaces each character is one."""
    return spaced(text).split()


@lru_cache(maxsize=2)
def splitter(pattern: str):
    import regex

    return regex.compile(pattern).findall


def coded_words(texts: Iterable[str | None], pattern: str = SPLIT_PATTERN) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of some texts, the code of each word in order, and the n + 1 places where texts begin."""
    find = splitter(pattern)
    code = defaultdict(count().__next__)
    codes = [np.fromiter(map(code.__getitem__, find(text)), np.int32) if text else np.empty(0, np.int32) for text in texts]
    edges = np.cumsum([0, *map(len, codes)])
    return list(code), np.concatenate([*codes, np.empty(0, np.int32)]), edges


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a .tiktoken rank file and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """A byte-pair encoder that splits texts by ``pattern`` first and knows no special tokens."""
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
