"""Toxicity scores from many weak voters.

Voters are words and word beginnings that labelled toxic texts have far more often than
others. A generative label model learns from the votes on all texts, labelled or not, how
often each voter fires on toxic and on other texts, and which voters fire together on toxic
ones: such voters are correlated and share their weight. The model's posterior labels, not
the raw votes, train the linear classifier that scores texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import count
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logkiln.llm.records import mix, portions, utf8
from logkiln.llm.repeats import grams

MARKS = b".,;:!?()[]{}\"'`*|#$%&<>~_=+-/\\"
BEGINNINGS = range(4, 10)  # characters of a word that a pattern voter looks at
BANDS = 12


@dataclass
class ToxicityModel:
    """Voters and the classifier's weights: one for each voter that fires, one for how often voters fire."""

    voters: dict[bytes, int]
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        values = features(*votes(texts, self.voters), len(texts), len(self.voters))
        return 1 / (1 + np.exp(-np.clip(values @ self.weights + self.bias, -50, 50)))


def patterns(word: bytes) -> list[bytes]:
    """A word and its beginnings; these end with a star, which no word does."""
    text = word.decode(errors="replace").lower()
    return [text.encode(), *(f"{text[:n]}*".encode() for n in BEGINNINGS if n < len(text))]


def words_of(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Distinct words without the marks around them, the word numbers of all texts, and the text of each."""
    code = defaultdict(count().__next__)
    codes = [np.fromiter(map(code.__getitem__, text.lower().split()), np.int32) for text in texts]
    owner = np.repeat(np.arange(len(texts)), [*map(len, codes)])
    return [word.strip(MARKS) for word in code], np.concatenate([*codes, np.empty(0, np.int32)]), owner


def votes(texts: list[bytes], voters: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """A pair (text, voter) for each word of a text that a voter fires on."""
    words, codes, owner = words_of(texts)
    fired = [[voters[p] for p in patterns(word) if p in voters] for word in words]
    size = np.fromiter(map(len, fired), np.int64, len(fired))
    flat = np.fromiter((v for own in fired for v in own), np.int64)
    start = np.cumsum(size) - size
    hit = np.flatnonzero(size[codes] > 0)
    n = size[codes[hit]]
    return np.repeat(owner[hit], n), flat[np.arange(n.sum()) + np.repeat(start[codes[hit]] - (np.cumsum(n) - n), n)]


def features(text: np.ndarray, voter: np.ndarray, n_texts: int, n_voters: int) -> np.ndarray:
    """For each text: which voters fire, and the logarithm of how often any does."""
    out = np.zeros((n_texts, n_voters + 1), np.float32)
    out[text, voter] = 1
    out[:, n_voters] = np.log1p(np.bincount(text, minlength=n_texts))
    return out


def shingle_bands(text: bytes) -> list[int]:
    """What near copies have in common: two of them agree in at least one of these numbers, other texts in none.

    Each number stands for the smallest hashes of the text's five-word shingles under four
    hash functions. Texts that share 80 % of their shingles agree in one with a probability of
    0.998.
    """
    from xxhash import xxh3_64_intdigest

    words = np.array([xxh3_64_intdigest(word) for word in text.lower().split()] or [0], np.uint64)
    shingles = np.unique(grams(words, min(5, len(words))))
    smallest = np.array([mix(shingles + seed).min() for seed in mix(np.arange(1, BANDS * 4 + 1, dtype=np.uint64))])
    return grams(smallest, 4)[::4].view(np.int64).tolist()


def one_of_each(labelled: DataFrame) -> DataFrame:
    """``labelled(id, text, toxic)`` without near copies, whose own words would otherwise look telling.

    Of texts with the same label that agree in a band, the one with the smallest id stays.
    """

    def sketch(batches):
        for batch in portions(batches):
            data, offsets = utf8(batch["text"])
            bands = [shingle_bands(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["toxic"], pa.array(bands, pa.list_(pa.int64()))], ["row", "toxic", "bands"])

    rows = labelled.withColumn("row", F.struct("id", F.xxhash64("text").alias("hash"))).dropDuplicates(["row", "toxic"])
    banded = rows.select("row", "toxic", "text").mapInArrow(sketch, "row struct<id long, hash long>, toxic int, bands array<long>").select("row", "toxic", F.posexplode("bands"))
    first = F.min("row").over(Window.partitionBy("toxic", "pos", "col"))
    kept = banded.select("row", "toxic", (first == F.col("row")).alias("first")).groupBy("row", "toxic").agg(F.bool_and("first").alias("first")).where("first")
    return rows.join(kept, ["row", "toxic"], "left_semi").select("text", "toxic")


def find_voters(labelled: DataFrame, most: int, least_texts: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Patterns that at least ``least_texts`` toxic texts have, and toxic texts far more often than others.

    Returns the patterns and how often each occurs in toxic and in other texts. Of
    beginnings and words that occur equally often, the shortest stands for all.
    """

    def count_patterns(batches):
        for batch in portions(batches, most=1 << 22):  # a text has several times as many patterns as words
            data, offsets = utf8(batch["text"])
            toxic = batch["toxic"].to_pylist()
            seen = Counter(), Counter()
            for a, b, label in zip(offsets[:-1], offsets[1:], toxic, strict=True):
                seen[label].update({p for word in set(data[a:b].tobytes().lower().split()) for p in patterns(word.strip(MARKS)) if p})
            every = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays([pa.array(every, pa.binary()), *(pa.array([side[p] for p in every], pa.int64()) for side in seen)], ["pattern", "clean", "toxic"])

    texts = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = texts[0] or 0, (texts[1] or 0) - (texts[0] or 0)
    if not toxic or not clean:
        return [], np.empty(0), np.empty(0)
    counted = labelled.mapInArrow(count_patterns, "pattern binary, clean long, toxic long").groupBy("pattern").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    lift = F.log(F.col("toxic") / toxic) - F.log((F.col("clean") + 0.5) / clean)
    telling = counted.where(F.col("toxic") >= least_texts).withColumn("lift", lift).where("lift > 2")
    shortest = telling.groupBy("toxic", "clean", "lift", F.substring("pattern", 1, min(BEGINNINGS))).agg(F.min(F.struct(F.length("pattern"), "pattern"))["pattern"].alias("pattern"))
    rows = shortest.orderBy(F.desc(F.col("toxic") * F.col("lift")), "pattern").limit(most).collect()
    rate = lambda part, whole: np.array([(x + 0.5) / (whole + 1) for x in part])
    return [bytes(row.pattern) for row in rows], rate([row.toxic for row in rows], toxic), rate([row.clean for row in rows], clean)


@dataclass
class LabelModel:
    """How often each voter fires on toxic and on other texts, and the share of its vote that counts."""

    prior: float
    toxic: np.ndarray
    clean: np.ndarray
    share: np.ndarray

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """The probability that texts are toxic, given which voters fire."""
        yes = np.log(self.toxic / self.clean) * self.share
        no = np.log((1 - self.toxic) / (1 - self.clean)) * self.share
        odds = np.log(self.prior / (1 - self.prior)) + fired @ (yes - no) + no.sum()
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


PAIRS = "pairs binary, sums binary"


def packed_pairs(both: np.ndarray) -> pa.RecordBatch:
    """How often each two voters fired together in either class, as one row."""
    flat = both.reshape(2, -1)
    pairs = np.flatnonzero(flat.any(axis=0))
    return pa.RecordBatch.from_arrays([pa.array([pairs.astype(np.int64).tobytes()]), pa.array([flat[:, pairs].tobytes()])], ["pairs", "sums"])


def added_pairs(batches, n: int) -> np.ndarray:
    """The sum of such rows for ``n`` voters."""
    flat = np.zeros((2, n * n))
    for batch in batches:
        for pairs, sums in zip(batch["pairs"], batch["sums"], strict=True):
            flat[:, np.frombuffer(pairs.as_py(), np.int64)] += np.frombuffer(sums.as_py()).reshape(2, -1)
    return flat.reshape(2, n, n)


def fit_label_model(texts: DataFrame, voters: dict[bytes, int], start: LabelModel, rounds: int = 4) -> LabelModel:
    """Improve ``start`` by expectation maximisation over the votes on all ``texts``."""
    n = len(voters)

    def vote(batches):
        for batch in portions(batches):
            data, offsets = utf8(batch["text"])
            text, voter = votes([data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], voters)
            edges = np.searchsorted(text, np.arange(batch.num_rows + 1))
            fired = [np.unique(voter[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(fired, pa.list_(pa.int32()))], ["fired"])

    cast = texts.mapInArrow(vote, "fired array<int>").groupBy("fired").agg(F.count("*").alias("texts")).checkpoint()
    model = start
    for _ in range(rounds):

        def expect(batches, model=model):
            both = np.zeros((2, n + 1, n + 1))  # a last voter that always fires counts the texts
            for batch in batches:
                fired = np.zeros((batch.num_rows, n + 1))
                row = np.repeat(np.arange(batch.num_rows), batch["fired"].value_lengths().to_numpy())
                fired[row, batch["fired"].flatten().to_numpy()] = 1
                fired[:, n] = 1
                toxic = model.posterior(fired[:, :n])
                weight = batch["texts"].to_numpy()
                both += [(fired * (weight * p)[:, None]).T @ fired for p in (toxic, 1 - toxic)]
            yield packed_pairs(both)

        # one record from each task, added up in two steps
        summed = cast.mapInArrow(lambda batches: expect(batches), PAIRS).repartition(isqrt(cast.rdd.getNumPartitions()) + 1)
        both = added_pairs(summed.mapInArrow(lambda batches: [packed_pairs(added_pairs(batches, n + 1))], PAIRS).toArrow().to_batches(), n + 1)
        size = both[:, n, n]
        rate = (both[:, :n, n] + 0.5) / (size[:, None] + 1)
        spread = np.sqrt(rate * (1 - rate))
        together = both[0, :n, :n] / max(size[0], 1) - np.outer(rate[0], rate[0])
        correlation = np.clip(together / np.outer(spread[0], spread[0]), 0, 1)
        np.fill_diagonal(correlation, 0)
        prior = float(np.clip(size[0] / max(size.sum(), 1), 0.001, 0.999))
        model = LabelModel(prior, rate[0], rate[1], 1 / (1 + np.where(correlation > 0.3, correlation, 0).sum(axis=1)))
    return model


def fit_classifier(values: np.ndarray, labels: np.ndarray, rounds: int = 30, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities as labels, by Newton's method."""
    x = np.hstack([values, np.ones((len(values), 1))]).astype(np.float64)
    weights = np.zeros(x.shape[1])
    penalty = np.append(np.full(x.shape[1] - 1, ridge), 1e-6)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), x.T @ (labels - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, voters: int = 300, least_texts: int = 5, label_trust: float = 0.95) -> ToxicityModel:
    """Learn to score texts from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Voters and the classifier are fitted on ``sample`` labelled texts at most, chosen by a
    hash of their ids. The label model counts votes over all of ``docs``. On labelled texts
    it takes the label for one more vote, which is right with probability ``label_trust``.
    Rows with a null id, and labels other than 0 and 1, teach nothing; conflicting labels
    of one text all count. At most ``voters`` patterns vote, those with the most toxic texts
    and the greatest lift first; near copies count as one text for this. Without both kinds
    of labels every score is the share of toxic ones.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    known = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").distinct()
    chosen = known.orderBy(F.xxhash64("id"), "id", "toxic").limit(sample)
    known_texts = texts.join(F.broadcast(chosen), "id").checkpoint()  # sample rows at most
    labelled = one_of_each(known_texts).checkpoint()
    telling, on_toxic, on_clean = find_voters(labelled, voters, least_texts)
    found = {pattern: k for k, pattern in enumerate(telling)}

    def vote(batches):
        for batch in portions(batches):
            data, offsets = utf8(batch["text"])
            text, voter = votes([data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], found)
            edges = np.searchsorted(text, np.arange(batch.num_rows + 1))
            fired = [voter[a:b].astype(np.int32) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            kept = [np.append(np.unique(x), len(x)) for x in fired]  # the voters, then how often any fired
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.list_(pa.int32())), batch["toxic"]], ["fired", "toxic"])

    rows = labelled.mapInArrow(vote, "fired array<int>, toxic int").collect()
    toxic = np.array([row.toxic for row in rows], np.float64)
    prior = float(np.clip(toxic.mean(), 0.001, 0.999)) if len(rows) else 0.001
    if not found:
        return ToxicityModel({}, np.zeros(1), float(np.log(prior / (1 - prior))))
    values = np.zeros((len(rows), len(found) + 1), np.float32)
    for k, row in enumerate(rows):
        values[k, row.fired[:-1]] = 1
        values[k, -1] = np.log1p(row.fired[-1])
    model = fit_label_model(texts.select("text"), found, LabelModel(prior, on_toxic, on_clean, np.ones(len(found))))
    posterior = np.clip(model.posterior(values[:, :-1]), 1e-6, 1 - 1e-6)
    odds = np.log(posterior / (1 - posterior)) + np.where(toxic == 1, 1, -1) * np.log(label_trust / (1 - label_trust))
    return ToxicityModel(found, *fit_classifier(values, 1 / (1 + np.exp(-odds))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each text; higher means more likely toxic.

    Only the text counts. Null texts score like empty ones. All rows and columns stay; an
    existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few hundred voters

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for part in portions([pa.RecordBatch.from_arrays([texts], ["text"])]):
            data, offsets = utf8(part["text"])
            out.append(shared.value.scores([data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]))
        return pa.array(np.concatenate(out).astype(np.float64))

    return docs.withColumn(score_column, score(F.col(f"`{text_column}`").cast("string")))
