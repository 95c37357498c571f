import os
import random

import pytest

from logkiln.llm import bytepairs
from logkiln.llm.bytepairs import decode_ids, encode_texts
from logkiln.llm.words import encoder, read_ranks

SCHEMA = "doc_id long, text string, ids string, doc int"


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.mark.parametrize("at_once,bucket_bytes", [(1 << 25, 1 << 25), (300, 4000)])
def test_equals_encoding_whole_texts_and_back(spark, ranks_path, monkeypatch, at_once, bucket_bytes):
    """Random characters of many scripts, marks and spaces, made up for the test."""
    rng = random.Random(2)
    monkeypatch.setattr(bytepairs, "BYTES_AT_ONCE", at_once)
    pieces = ["it's", " don't", "  ", "\n\n ", "\t", " 12345", "½", "ñandú", "Straße", "漢字", "🎉", "\0", "\x1c", "　", " ", "-->", " <|endoftext|>", "ʼs", "İ"]
    texts = ["".join(rng.choice([*pieces, chr(rng.randrange(32, 0x2FFF))]) for _ in range(rng.randrange(60))) for _ in range(100)]
    texts += [None, "", "a" * 30_000, " " * 5000 + "x", texts[0], texts[0]]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", "x", 1)]
    found = decode_ids(encode_texts(spark.createDataFrame(rows, SCHEMA), ranks_path, bucket_bytes=bucket_bytes), ranks_path).collect()
    encode = encoder(read_ranks(ranks_path)).encode_ordinary
    assert {r.doc: (r.ids, bytes(r.decoded)) for r in found} == {i: (encode(t or ""), (t or "").encode()) for i, t, *_ in rows}
    assert len(found) == len(rows)


def test_decodes_missing_ids(spark, ranks_path):
    assert [bytes(r.decoded) for r in decode_ids(spark.createDataFrame([(None,), ([],)], "ids array<int>"), ranks_path).collect()] == [b"", b""]


def test_empty_table(spark, ranks_path):
    assert decode_ids(encode_texts(spark.createDataFrame([], SCHEMA), ranks_path), ranks_path).count() == 0


def test_splits_every_character_like_the_encoder(ranks_path):
    from logkiln.llm.words import coded_words

    encode, one = encoder(read_ranks(ranks_path)).encode_ordinary, encoder(read_ranks(ranks_path), bytepairs.WHOLE).encode_ordinary
    wrong = []
    for begin in range(0, 0x110000, 64):
        text = "".join(f" a{chr(c)}{chr(c)}1 {chr(c)}." for c in range(begin, begin + 64) if not 0xD800 <= c < 0xE000)
        words, codes, _ = coded_words([text])
        if [x for k in codes for x in one(words[k])] != encode(text):
            wrong.append(begin)
    assert not wrong, wrong
