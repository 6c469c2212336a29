"""Tell good documents from bad ones without labels.

Several simple heuristics vote on every document and may abstain. Expectation-maximisation estimates
how often each is right, from nothing but how their votes agree, and with that the chance that a
document with given votes is good. These chances label a bounded sample, from which a linear model
over hashed features of the text learns to score any document, also where all heuristics abstain.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.frames import documents, free_name, stored
from vitrina.llm.text_stats import COUNTS, counts_of

SLOTS = 1 << 16
#: Documents that the linear model learns from at most.
SAMPLE = 20_000
LABELLERS = ("symbols", "capitals", "marks", "repetition", "vocabulary", "word length", "plain words")
#: A labeller's right and wrong votes that are imagined before any is seen.
BELIEF = (9.0, 1.0)
ROUNDS = 50

#: Classes of bytes that word shapes are made of: letters by case and digits; other signs stay.
CLASSES = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b >= 128 else ord("0") if 48 <= b <= 57 else b
    for b in range(256))


def shapes_of(text: str | None) -> Counter:
    """How often each word shape occurs: the classes of a word's first and last two bytes."""
    return Counter([w[:1] + w[-2:] for w in (text or "").encode().translate(CLASSES).split()])


def votes_of(counts: dict[str, int], shapes: Counter) -> list[int]:
    """One vote per labeller: 1 for good, 0 for bad, -1 for no opinion. Texts under 5 words get none.

    Each kind of junk is known to more than one labeller; only plain, varied text gets a good vote.
    """
    n = counts["n_words"]
    if n < 5:
        return [-1] * len(LABELLERS)
    plain = sum(times for shape, times in shapes.items() if shape[:1] in b"aA" and not shape.strip(b"aA.,;:'-"))
    varied = counts["n_repeat_words"] <= 0.2 * n and counts["n_upper"] <= 0.2 * n
    bad = (counts["n_symbols"] > 0.3 * n, counts["n_upper"] > 0.4 * n, counts["n_marks"] > 0.3 * n,
           counts["n_repeat_words"] > 0.3 * n, counts["n_distinct"] < 0.25 * min(n, 1000),
           not 2.5 <= counts["word_chars"] / n <= 12, plain < 0.7 * n)
    votes = [0 if b else -1 for b in bad]
    return votes[:-1] + [1 if plain > 0.8 * n and varied else votes[-1]]


def slots_of(counts: dict[str, int], shapes: Counter) -> np.ndarray:
    """Slots of the text's features: word shapes with their rounded share, and rounded shares of the counts."""
    n = max(1, counts["n_words"])
    features = [b"%s %d" % (shape, 8 * times // n) for shape, times in shapes.items() if 50 * times >= n]
    features += [b"%s=%d" % (name.encode(), min(8, 8 * counts[name] // n)) for name in COUNTS[2:]]
    return np.unique(np.array([zlib.crc32(f) % SLOTS for f in features], np.int32))


def posteriors(patterns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that a document with each pattern of votes is good, and the accuracy of each labeller.

    ``patterns`` has a row per pattern and a column per labeller, ``counts`` the documents that have it.
    """
    good, bad = patterns == 1, patterns == 0
    accuracy, share = np.full(patterns.shape[1], BELIEF[0] / sum(BELIEF)), 0.8
    for _ in range(ROUNDS):
        weight = np.log(accuracy / (1 - accuracy))
        chance = 1 / (1 + np.exp(-(good @ weight - bad @ weight + np.log(share / (1 - share)))))
        right = counts @ (good * chance[:, None] + bad * (1 - chance)[:, None])
        accuracy = (right + BELIEF[0]) / (counts @ (good | bad) + sum(BELIEF))
        share = (counts @ chance + 8) / (counts.sum() + 10)
    return chance, accuracy


@dataclass
class LinearScorer:
    bias: float
    weights: np.ndarray

    def score(self, slots: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.array([self.bias + self.weights[s].sum() for s in slots], np.float64)))


def fit(slots: list[np.ndarray], chances: np.ndarray, rate: float = 0.1, batch: int = 64, steps: int = 2000,
        seed: int = 7) -> LinearScorer:
    """Logistic regression to chances between 0 and 1 instead of labels. Without examples every text scores 0.5."""
    weights, seen, bias = np.zeros(SLOTS), np.full(SLOTS, 1e-2), 0.0
    random = np.random.default_rng(seed)
    for _ in range(steps if len(slots) else 0):
        chosen = random.integers(0, len(slots), batch)
        sizes, flat = np.array([len(slots[i]) for i in chosen]), np.concatenate([slots[i] for i in chosen])
        margin = bias + np.bincount(np.repeat(np.arange(batch), sizes), weights[flat], batch)
        error = (1 / (1 + np.exp(-margin)) - chances[chosen]) / batch
        used, place = np.unique(flat, return_inverse=True)
        step = np.bincount(place, np.repeat(error, sizes), len(used)) + 1e-5 * weights[used]
        seen[used] += step ** 2
        weights[used] -= rate * step / np.sqrt(seen[used])
        bias -= rate * error.sum()
    return LinearScorer(bias, weights)


def _features(text: Column | str) -> Column:
    @F.arrow_udf("votes array<int>, slots array<int>")
    def features(texts: pa.Array) -> pa.Array:
        votes, slots = [], []
        for text in texts.to_pylist():
            counts = dict(zip(COUNTS, counts_of(text)))
            shapes = shapes_of(text)
            votes.append(votes_of(counts, shapes))
            slots.append(slots_of(counts, shapes))
        kind = pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array(votes, kind), pa.array(slots, kind)], names=["votes", "slots"])

    return features(text)


def features(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Votes and feature slots of every document, worked out once and stored: key, votes, slots."""
    seen = docs.select(F.col(key).alias("key"), _features(text).alias("f")).select("key", "f.votes", "f.slots")
    return stored(seen, "quality")


def learn_from(seen: DataFrame, sample: int = SAMPLE) -> LinearScorer:
    """Estimate the labellers on the votes of all documents and fit the scorer to at most ``sample`` of them."""
    found = seen.groupBy("votes").count().toArrow().sort_by("count")
    patterns = np.array(found["votes"].to_pylist(), np.int64).reshape(-1, len(LABELLERS))
    chances, _ = posteriors(patterns, found["count"].to_numpy())
    by_votes = {tuple(p): c for p, c in zip(patterns.tolist(), chances)}
    # Rows in the order of a hash of their key are a random sample, and the same one in every run.
    rows = seen.orderBy(F.xxhash64("key"), "key", "slots").limit(sample).toArrow()
    return fit([np.asarray(s.values) for s in rows["slots"]],
               np.array([by_votes[tuple(v)] for v in rows["votes"].to_pylist()]))


def learn(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> LinearScorer:
    """A scorer learned from documents without labels; at most ``sample`` of them train the linear model."""
    return learn_from(features(docs, key, text), sample)


def score(text: Column | str, model: LinearScorer) -> Column:
    """Chance between 0 and 1 that a text is good."""
    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        slots = [slots_of(dict(zip(COUNTS, counts_of(t))), shapes_of(t)) for t in texts.to_pylist()]
        return pa.array(model.score(slots), pa.float64())

    return chance(text)


def score_slots(slots: Column | str, model: LinearScorer) -> Column:
    """The same chance from feature slots that are already known."""
    @F.arrow_udf("double")
    def chance(arrays: pa.Array) -> pa.Array:
        return pa.array(model.score([np.asarray(a.values) for a in arrays]), pa.float64())

    return chance(slots)


def accepted(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """Documents that score ``least`` or more by a model learned from all of them.

    Their features are worked out once and stored beside them. Columns and repeated rows stay.
    """
    extra = free_name(docs, "features")
    seen = stored(docs.withColumn(extra, _features(text)), "quality")
    model = learn_from(seen.select(F.col(key).alias("key"), f"{extra}.votes", f"{extra}.slots"))
    return seen.where(score_slots(f"{extra}.slots", model) >= least).drop(extra)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model learned from heuristics alone: doc_id, score, kept.

    Texts are read once: the features that the model learns from are also those that it scores.
    """
    seen = features(documents(spark, folder).select("doc_id", "text"))
    scored = seen.select(F.col("key").alias("doc_id"), score_slots("slots", learn_from(seen)).alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)
