import random

import numpy as np
import pytest

from logkiln.llm.toxicity import LabelModel, fit_classifier, fit_label_model, score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, toxic string, score string, lang int"
RUDE = ["blorg", "snarf", "grumptious", "grumptified", "zogging"]  # invented insults


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented words; toxic texts have one to three rude ones in them. One label in fifty is wrong."""
    rng = random.Random(7)
    plain = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    rows, truth = [], {}
    for i in range(1500):
        words = [rng.choice(plain) for _ in range(rng.randint(20, 120))]
        truth[i] = i % 9 == 0
        for _ in range(rng.randint(1, 3) * truth[i]):
            words.insert(rng.randrange(len(words)), rng.choice(RUDE).title() + rng.choice(["", "!", ","]))
        rows.append((i, " ".join(words), "x", "x", 1))
    rows += [(2000, None, "x", "x", 1), (2001, "", "x", "x", 1), (None, "blorg", "x", "x", 1), rows[0]]
    labels = [(i, int(truth[i] != (i % 50 == 1)), 1) for i in range(0, 1500) if i % 4] + [(None, 1, 1), (5, None, 1), (9, 7, 1), (10, 0, 1)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int, text int"), truth


def test_held_out_accuracy(corpus):
    docs, labels, truth = corpus
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    assert scored.columns == docs.columns
    rows = scored.collect()
    assert len(rows) == docs.count()
    held_out = [(row.score >= 0.3, truth[row.doc_id]) for row in rows if row.doc_id in truth and row.doc_id % 4 == 0]
    assert np.mean([a for a, b in held_out if b]) > 0.95
    assert np.mean([a for a, b in held_out if not b]) < 0.02
    scores = {row.doc_id: row.score for row in rows}
    assert scores[2000] == scores[2001] < 0.3 <= scores[None]
    assert all(0 <= x <= 1 for x in scores.values())


def test_without_labels_or_texts(corpus):
    docs, labels, _ = corpus
    assert all(row.score == pytest.approx(0.001) for row in score_toxicity(docs, train_toxicity(docs, labels.limit(0))).collect())
    assert score_toxicity(docs.limit(0), train_toxicity(docs.limit(0), labels)).count() == 0


def test_classifier_follows_probabilities():
    x = np.repeat([[0.0], [1.0]], 1000, axis=0)
    weights, bias = fit_classifier(x, np.repeat([0.1, 0.8], 1000), ridge=1e-6)
    assert 1 / (1 + np.exp(-bias)) == pytest.approx(0.1, abs=1e-3)
    assert 1 / (1 + np.exp(-bias - weights[0])) == pytest.approx(0.8, abs=1e-3)


def test_near_copies_are_one_witness(spark, corpus):
    """Copies of one rude text, each with another word changed, must not turn its ordinary words into voters."""
    docs, labels, _ = corpus
    rng = random.Random(3)
    rare = ["".join(rng.choice("bcdfgkpqvwxz") for _ in range(9)) for _ in range(120)]
    copies = [" ".join(rare[:k] + [f"changed{k}"] + rare[k + 1 :]) for k in range(100)]
    found = []
    for many in (copies[:1], copies):
        more = spark.createDataFrame([(5000 + k, text, "x", "x", 1) for k, text in enumerate(many)], SCHEMA)
        known = spark.createDataFrame([(5000 + k, 1, 1) for k in range(len(many))], "doc_id long, toxic int, text int")
        found.append(set(train_toxicity(docs.unionByName(more), labels.unionByName(known)).voters))
    assert found[0] == found[1] and b"blor*" in found[0]


def test_label_model_equals_a_plain_version(spark):
    """Expectation maximisation, one text after another."""
    rng = random.Random(1)
    texts = []
    for k in range(400):
        aa, bb, dd = (rng.random() < p for p in ((0.8, 0.5, 0.2) if k % 5 == 0 else (0.1, 0.05, 0.2)))
        texts.append(" ".join(["aa"] * aa + ["bb", "cc"] * bb + ["dd"] * dd))  # cc always comes with bb
    voters = {b"aa": 0, b"bb": 1, b"cc": 2, b"dd": 3}
    start = LabelModel(0.2, np.full(4, 0.6), np.full(4, 0.1), np.ones(4))
    found = fit_label_model(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5), voters, start, rounds=2)

    fired = [[int(w in t.split()) for w in ("aa", "bb", "cc", "dd")] for t in texts]
    prior, rates, share = 0.2, [[0.6] * 4, [0.1] * 4], [1.0] * 4
    for _ in range(2):
        belief = []
        for row in fired:
            odds = np.log(prior / (1 - prior))
            for v, x in enumerate(row):
                odds += share[v] * np.log(rates[0][v] / rates[1][v] if x else (1 - rates[0][v]) / (1 - rates[1][v]))
            belief.append(1 / (1 + np.exp(-odds)))
        sides = [belief, [1 - p for p in belief]]
        sizes = [sum(side) for side in sides]
        rates = [[(sum(p * row[v] for p, row in zip(side, fired, strict=True)) + 0.5) / (size + 1) for v in range(4)] for side, size in zip(sides, sizes, strict=True)]
        prior = sizes[0] / len(texts)
        share = []
        for v in range(4):
            weight = 1.0
            for u in range(4):
                r = rates[0]
                together = sum(p * row[v] * row[u] for p, row in zip(belief, fired, strict=True)) / sizes[0] - r[v] * r[u]
                linked = together / np.sqrt(r[v] * (1 - r[v]) * r[u] * (1 - r[u]))
                weight += min(linked, 1) * (linked > 0.3 and u != v)
            share.append(1 / weight)
    assert share[1] < 0.6 < share[0]
    assert found.prior == pytest.approx(prior)
    assert [found.toxic, found.clean, found.share] == [pytest.approx(x) for x in (*rates, share)]
