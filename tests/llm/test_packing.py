import os
import random
from collections import defaultdict

import numpy as np
import pytest

from logkiln.llm import packing
from logkiln.llm.counts import Matcher, count_tokens
from logkiln.llm.packing import best_fit_decreasing, pack_texts
from logkiln.llm.words import coded_words, encoder, read_ranks

SCHEMA = "doc_id long, text string, tokens string, docs int"


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def made_up_rows():
    """Random words and odd rows, made up for the test."""
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(["the", "être", "straightforward", "x9", "漢字", "!!"]) for _ in range(rng.randrange(120)))) for i in range(80)]
    return [(*r, "x", 1) for r in [*rows, (200, None), (201, ""), (202, "word " * 3000), (203, "z" * 5000), rows[3], (None, "no id here")]]


def test_best_fit_equals_a_plain_search():
    rng = random.Random(1)
    for length in (1, 7, 8, 100):
        sizes = np.array([rng.randint(1, length) for _ in range(200)])
        rows, room = [], []
        for piece in np.argsort(-sizes, kind="stable").tolist():
            fits = [k for k in range(len(rows)) if room[k] >= sizes[piece]]
            if fits:
                k = min(fits, key=lambda k: room[k])
            else:
                k = len(rows)
                rows.append([])
                room.append(length)
            rows[k].append(piece)
            room[k] -= sizes[piece]
        found = best_fit_decreasing(sizes, length)
        assert sorted(p for row in found for p in row) == list(range(200))
        assert sorted(int(sizes[row].sum()) for row in found) == sorted(int(sizes[row].sum()) for row in rows)


@pytest.mark.parametrize("pool", [1 << 23, 700])
def test_packed_rows_hold_every_token_once(spark, ranks_path, monkeypatch, pool):
    monkeypatch.setattr(packing, "POOL_TOKENS", pool)
    rows, length = made_up_rows(), 256
    found = pack_texts(spark.createDataFrame(rows, SCHEMA), ranks_path, length).collect()
    pieces = defaultdict(list)
    for row in found:
        line = np.frombuffer(bytes(row.tokens), np.uint16)
        assert len(line) == length and (line[row.cu_seqlens[-1] :] == 50256).all()
        for doc, at, a, b in zip(row.docs, row.position_resets, row.cu_seqlens[:-1], row.cu_seqlens[1:], strict=True):
            pieces[doc].append((at, line[a:b].tolist()))
    encode = encoder(read_ranks(ranks_path)).encode_ordinary
    want = defaultdict(list)
    for doc, text, *_ in rows:
        ids = encode(text or "")
        want[doc] += [(at, ids[at : at + length]) for at in range(0, len(ids), length)]
    assert {k: sorted(v) for k, v in pieces.items()} == {k: sorted(v) for k, v in want.items() if v}


def greedy(word, vocabulary):
    longest, n = max(map(len, vocabulary)), 0
    while word:
        word = word[next(k for k in range(min(longest, len(word)), 0, -1) if word[:k] in vocabulary) :]
        n += 1
    return n


def test_matcher_equals_greedy_search():
    rng = random.Random(8)
    for _ in range(30):
        vocabulary = {bytes([b]) for b in range(256)} | {bytes(rng.choice(b"abc") for _ in range(rng.randint(2, 9))) for _ in range(25)}
        matcher = Matcher(vocabulary)
        for _ in range(200):
            word = bytes(rng.choice(b"abcd") for _ in range(rng.randrange(40)))
            assert matcher.count(word) == greedy(word, vocabulary)


def test_counts_of_texts(spark, ranks_path):
    rows, vocabulary = made_up_rows(), set(read_ranks(ranks_path))
    found = {r.doc: tuple(r)[1:] for r in count_tokens(spark.createDataFrame(rows, SCHEMA), ranks_path).collect()}
    for doc, text, *_ in rows:
        words, codes, _ = coded_words([text])
        assert found[doc] == (len((text or "").encode()), len(codes), sum(greedy(words[k].encode(), vocabulary) for k in codes))


def test_empty_tables(spark, ranks_path):
    nothing = spark.createDataFrame([], SCHEMA)
    assert pack_texts(nothing, ranks_path).count() == count_tokens(nothing, ranks_path).count() == 0
