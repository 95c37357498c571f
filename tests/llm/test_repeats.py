import random

import pytest

from logkiln.llm import repeats
from logkiln.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, doc string, bucket string"


def brute_force(rows, length):
    """(id, text) -> removed places, from a dictionary of every window's earliest start."""
    texts = {(-1 if i is None else i, (t or "").encode()) for i, t in rows}
    first = {}
    for i, b in texts:
        for k in range(len(b) - length + 1):
            w = b[k : k + length]
            first[w] = min(first.get(w, (i, k)), (i, k))
    out = {}
    for i, b in texts:
        gone = set()
        for k in range(len(b) - length + 1):
            if first[b[k : k + length]] < (i, k):
                gone.update(range(k, k + length))
        out[i, b] = gone
    return out


def made_up_texts():
    """Random words with shared passages, copies, edits and periodic stretches, made up for the test."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(k) for k in (15, 30, 60, 200)]
    rows = [(i, " ".join(rng.choice([prose(20), rng.choice(shared)]) for _ in range(rng.randint(1, 6)))) for i in range(60)]
    near = prose(300)
    for i in range(60, 100):
        cut = rng.randrange(len(near))
        rows.append((i, near[:cut] + word() + near[cut + 3 :]))
    rows += [(i, near) for i in range(100, 110)]
    rows += [(200, "ab" * 300), (201, "x" * 5000), (202, "x" * 99), (203, "x" * 100), (204, ""), (205, None), (206, "y" * 150 + "\0" * 250)]
    rows += [rows[3], rows[3], (5, near), (None, shared[3]), (None, None)]
    return rows


@pytest.mark.parametrize("crowded,searched,bucket_bytes", [(2000, 1 << 20, 1 << 25), (3, 4000, 2000)])
def test_equals_brute_force(spark, monkeypatch, crowded, searched, bucket_bytes):
    rows = made_up_texts()
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "SEARCHED", searched)
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA).repartition(5)
    found = remove_repeats(docs, bucket_bytes=bucket_bytes).collect()
    assert len(found) == len(rows)
    want = brute_force(rows, 100)
    left = {(i, bytes(x for k, x in enumerate(b) if k not in gone)): gone for (i, b), gone in want.items()}
    for row in found:
        gone = {k for s in row.spans for k in range(s.start, s.end)}
        assert gone == left[-1 if row.doc is None else row.doc, bytes(row.kept)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
