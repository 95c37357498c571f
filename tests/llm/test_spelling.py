import random
import re
from collections import Counter

import pytest

from logkiln.llm.spelling import count_words, follow, neighbours, spelling_variants

SCHEMA = "doc_id long, text string, word string, n int"


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted([a, b], key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_version(texts, least_letters=7, dominance=10):
    """Compare every two words."""
    runs = [run for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs)
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= 2}
    near = {w: [x for x in words if one_letter_apart(w, x)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[word] = best if best and words[best] >= dominance * words[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts():
    """Invented words of few letters, so that many are near each other, some far more frequent than others."""
    rng = random.Random(2)
    words = ["".join(rng.choice("abéz") for _ in range(rng.randint(6, 9))) for _ in range(700)]
    bag = [word for k, word in enumerate(words) for _ in range(1 + 3000 // (k + 1) ** 2)] + words
    chain = ["abcdefghij"] * 2 + ["abcdefghik"] * 20 + ["abcdefghil"] * 200 + ["abcdefgil"] * 2100
    odd = ["Ünwörter", "Ünwörtër"] * 3 + ["naïveté×÷", "STRASSEN", "straßen", "Straßen", "aaaaaaaa", "aaaaaaa"] * 2 + ["q" * 3000, "q" * 3001] * 2 + ["不要words", "a1b2c3d4"]
    bag += chain + odd
    rng.shuffle(bag)
    return [" ".join(bag[k : k + 50]) for k in range(0, len(bag), 50)] + [None, "", " \n", "kurz"]


def test_equals_comparing_every_two_words(spark, texts):
    docs = spark.createDataFrame([(k, text, "x", 1) for k, text in enumerate(texts)], SCHEMA).repartition(3)
    found = [tuple(row) for row in spelling_variants(docs).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_version(texts)
    assert ("abcdefghij", "abcdefghik", "abcdefgil", 2, 1, 20) not in found  # three words of one length, each near the others
    assert {row[2] for row in found if row[0].startswith("abcdefg")} == {"abcdefgil"}


def test_small_filters_change_nothing(spark, texts):
    words = count_words(spark.createDataFrame([(text,) for text in texts], "text string"))
    pairs = [sorted(map(tuple, neighbours(words, size).collect())) for size in (1 << 25, 64)]
    assert pairs[0] == pairs[1] and len(pairs[0]) > 100


def test_follows_long_chains(spark):
    chain = spark.createDataFrame([(str(k), str(k + 1)) for k in range(13)], "word string, form string")
    assert {row.root for row in follow(chain, 13).collect()} == {"13"}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None, "x", 1), (2, "a b c", "x", 1)], SCHEMA)
    assert spelling_variants(docs).collect() == [] == spelling_variants(docs.limit(0)).collect()
    with pytest.raises(ValueError):
        spelling_variants(docs, dominance=1)
