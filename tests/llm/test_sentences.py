import random

import pytest

from logkiln.llm.sentences import remove_repeated_passages, sentence_edges

SCHEMA = "doc_id long, text string, bucket string, doc int"


def brute_force(rows, sentences, words):
    """Each text without the sentences of every run that also starts earlier."""
    split = {}
    for doc, text in rows:
        raw = (text or "").encode()
        edges = sentence_edges(raw)
        split[-1 if doc is None else doc, text] = [raw[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]

    number = {}

    def runs(parts):
        size = [len(p.split()) for p in parts]
        names = [number.setdefault(tuple(p.lower().split()), len(number)) for p in parts]
        for i in range(len(parts)):
            total = 0
            for j in range(i + 1, len(parts) + 1):
                total += size[j - 1]
                if size[i] and (j - i >= sentences and total >= words or j - i == 1 and total >= 2 * words):
                    yield i, j, tuple(names[i:j])

    first = {}
    for (doc, _), parts in split.items():
        for i, _, run in runs(parts):
            first[run] = min(first.get(run, (doc, i)), (doc, i))
    out = {}
    for (doc, text), parts in split.items():
        gone = {k for i, j, run in runs(parts) if first[run] < (doc, i) for k in range(i, j)}
        out[doc, text] = (len(gone), b"".join(p for k, p in enumerate(parts) if k not in gone).decode())
    return out


@pytest.mark.parametrize("bucket_bytes", [1 << 25, 3000])
def test_equals_brute_force(spark, bucket_bytes):
    """Random sentences with shared passages and odd rows, made up for the test."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(2, 5)))
    line = lambda: " ".join(word() for _ in range(rng.choice([1, 3, 8, 12, 30]))) + rng.choice([". ", "! ", "?\n", ".\n\n", "\n", '." ', "。"])
    shared = ["".join(line() for _ in range(rng.randint(2, 8))) for _ in range(6)]
    rows = [(i, "".join(rng.choice([line(), line(), rng.choice(shared)]) for _ in range(rng.randint(1, 9)))) for i in range(150)]
    rows += [(500, None), (501, ""), (502, "\n\n . "), (503, shared[2].upper().replace(" ", "\t")), rows[4], rows[4], (6, rows[9][1]), (None, shared[3]), (504, "x y z. " * 400)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(6)
    found = remove_repeated_passages(docs, sentences=2, words=12, bucket_bytes=bucket_bytes).collect()
    want = brute_force(rows, 2, 12)
    assert sorted((r.doc is None, r.doc or 0, r.n_removed, r.text) for r in found) == sorted((d is None, d or 0, *want[-1 if d is None else d, t]) for d, t in rows)


def test_removes_a_passage_to_its_end(spark):
    """A long sentence and a shorter one, made up for the test, with other text after each copy."""
    passage = " ".join(f"a{i}" for i in range(40)) + ". " + " ".join(f"b{i}" for i in range(20)) + ". "
    docs = spark.createDataFrame([(1, passage + "One end.", "x", 1), (2, passage + "Another end.", "x", 1), (3, passage, "x", 1)], SCHEMA)
    assert {r.doc: r.text for r in remove_repeated_passages(docs).collect()} == {1: passage + "One end.", 2: "Another end.", 3: ""}


def test_characters_count_as_words_in_scripts_without_spaces(spark):
    """Short Chinese sentences, made up for the test; a single one of them is no passage."""
    passage, single = "我们今天去公园散步。\n天气很好，人也不多。", "他昨天晚上在家里看了一本很长的书。\n"
    texts = [passage + "然后回家。" + single, single + "早上好。" + passage]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA)
    assert {r.doc: r.text for r in remove_repeated_passages(docs).collect()} == {0: texts[0], 1: single + "早上好。"}


def test_long_runs_of_marks_take_no_longer():
    for text in (b"." * 1_000_000, b" " * 1_000_000, b"x.)" * 300_000):
        assert sentence_edges(text) == [0, len(text)]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
