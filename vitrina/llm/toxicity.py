"""Score documents for toxicity with a factorization machine over hashed terms.

A linear model adds up the weights of single words. A factorization machine also gives every term a
short vector and adds the products of all pairs, so an insult can weigh more beside the name of a
group than either does alone. The terms of a text are its distinct words and the first letters of
each, which inflected and compound words share; a hash maps them to a fixed number of weights.

The model learns from a bounded sample of labelled documents; scoring covers whole texts of all.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.frames import documents

WORD = re.compile(r"[^\W\d_]+")
#: Weights that terms are hashed to, and numbers in a term's vector.
SLOTS = 1 << 18
FACTORS = 4
#: First letters that count as a term of their own.
STEM = 4
#: Share of the labelled texts that make a term common, and the texts that any term needs to get a weight.
COMMON = 1 / 500
LEAST_TEXTS = 5
#: Standard deviations by which the labels of a common term must differ from those of all texts, and
#: those by which a rare term's labels or a pair's must differ.
DEVIATIONS = 4
RARE_DEVIATIONS = 6
#: Most frequent terms whose pairs are tested.
PAIRED = 2048
#: Labelled documents that the model learns from at most.
SAMPLE = 20_000


def term_slots(text: str | None) -> np.ndarray:
    """Slots of the distinct terms of a text, in ascending order."""
    words = set(WORD.findall((text or "").lower()))
    terms = words | {w[:STEM] + "-" for w in words if len(w) > STEM}
    crc = zlib.crc32
    return np.unique(np.array([crc(t.encode()) % SLOTS for t in terms], np.int32))


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, slots: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-odds of texts whose slots lie one after another, each text ending at its place in ``ends``."""
        return _margins(self.bias, self.weights, self.vectors, slots, ends)[0]

    def score(self, texts: list[str | None]) -> np.ndarray:
        parts = [term_slots(t) for t in texts]
        ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
        return 1 / (1 + np.exp(-self.margins(np.concatenate([*parts, np.zeros(0, np.int32)]), ends)))


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows; a text without terms has sum 0."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, 0, dtype=np.float64)])
    return total[ends] - total[np.concatenate([[0], ends[:-1]])]


def _margins(bias, weights, vectors, slots, ends):
    factors = vectors[slots]
    summed = _sums(factors, ends)
    pairs = (summed ** 2 - _sums(factors ** 2, ends)).sum(1) / 2
    return bias + _sums(weights[slots], ends) + pairs, factors, summed


def _telling(slots: list[np.ndarray], labels: np.ndarray, share: float) -> np.ndarray:
    """Terms that get weights: those whose texts have label 1 clearly more or less often than others, and
    those that only tell something beside another term.

    The many terms of single texts would let the model learn those texts by heart.
    """
    texts = np.bincount(np.concatenate(slots), minlength=SLOTS)
    marked = np.bincount(np.concatenate([s for s, y in zip(slots, labels) if y]), minlength=SLOTS)
    off = np.abs(marked - texts * share) / np.sqrt(np.maximum(texts, 1) * share * (1 - share))
    needed = np.where(texts >= COMMON * len(slots), DEVIATIONS, RARE_DEVIATIONS)
    telling = (texts >= LEAST_TEXTS) & (off >= needed)
    frequent = np.argsort(-texts, kind="stable")[:PAIRED]
    frequent = frequent[texts[frequent] >= LEAST_TEXTS]
    telling[frequent[_telling_in_pairs(slots, labels, frequent)]] = True
    return telling


def _telling_in_pairs(slots: list[np.ndarray], labels: np.ndarray, terms: np.ndarray, block: int = 1024) -> np.ndarray:
    """Which terms have a partner such that each clearly changes how often texts with the other have label 1."""
    column = np.full(SLOTS, -1)
    column[terms] = np.arange(len(terms))
    texts, marked = np.zeros((2, len(terms), len(terms)), np.float32)
    for at in range(0, len(slots), block):
        has = np.zeros((len(slots[at:at + block]), len(terms)), np.float32)
        for row, found in zip(has, slots[at:at + block]):
            known = column[found]
            row[known[known >= 0]] = 1
        texts += has.T @ has
        has = has[labels[at:at + block] == 1]
        marked += has.T @ has
    alone = ((marked.diagonal() + 0.5) / (texts.diagonal() + 1))[:, None]
    clear = np.abs(marked - texts * alone) >= RARE_DEVIATIONS * np.sqrt(texts * alone * (1 - alone))
    clear &= texts >= max(LEAST_TEXTS, COMMON * len(slots))
    return (clear & clear.T).any(1)


def fit(slots: list[np.ndarray], labels: np.ndarray, steps: int = 500, batch: int = 256, rate: float = 0.1,
        decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
    """Logistic loss, adaptive steps per weight, and weight decay on the terms of each batch.

    Goes over the examples eight times, or more often until it has taken ``steps`` steps.

    Without examples of both labels every text gets their share, or 0.5 without any.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    if not 0 < labels.sum() < len(labels):
        return FactorizationMachine(bias, np.zeros(SLOTS, np.float32), np.zeros((SLOTS, FACTORS), np.float32))
    known = _telling(slots, labels, share)
    slots = [s[known[s]] for s in slots]
    random = np.random.default_rng(seed)
    weights, vectors = np.zeros(SLOTS), random.normal(0, 0.01, (SLOTS, FACTORS)) * known[:, None]
    seen, seen_vectors = np.full(SLOTS, 1e-2), np.full((SLOTS, FACTORS), 1e-2)
    labels = labels.astype(np.int64)
    balance = np.sqrt(len(labels) / 2 / np.bincount(labels))  # halfway to equal say for both labels
    for _ in range(max(8, steps * batch // len(labels))):
        order = random.permutation(len(labels))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            sizes = np.array([len(slots[i]) for i in chosen])
            flat, ends = np.concatenate([slots[i] for i in chosen]), np.cumsum(sizes)
            margin, factors, summed = _margins(bias, weights, vectors, flat, ends)
            error = (1 / (1 + np.exp(-margin)) - labels[chosen]) * balance[labels[chosen]] / len(chosen)
            each = np.repeat(error, sizes)
            used, place = np.unique(flat, return_inverse=True)
            step = np.bincount(place, each, len(used)) + decay * weights[used]
            seen[used] += step ** 2
            weights[used] -= rate * step / np.sqrt(seen[used])
            pull = each[:, None] * (np.repeat(summed, sizes, 0) - factors)
            step = np.stack([np.bincount(place, pull[:, f], len(used)) for f in range(FACTORS)], 1) + decay * vectors[used]
            seen_vectors[used] += step ** 2
            vectors[used] -= rate * step / np.sqrt(seen_vectors[used])
            bias -= rate * error.sum()
    return FactorizationMachine(bias, weights.astype(np.float32), vectors.astype(np.float32))


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          sample: int = SAMPLE) -> FactorizationMachine:
    """Fit a model to at most ``sample`` labelled documents, chosen by a hash of their key.

    Null labels and labels of unknown documents don't count; repeated ones count each time.
    """
    @F.arrow_udf("array<int>")
    def slots(texts: pa.Array) -> pa.Array:
        return pa.array([term_slots(t.as_py()) for t in texts], pa.list_(pa.int32()))

    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, F.col(label).alias("label"))
              .orderBy(F.xxhash64(key), key, "label").limit(sample))
    # The sample is bounded, so it can go to every scan of the documents.
    rows = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select(key, "label", slots("text").alias("slots"))
    found = rows.toArrow().sort_by([(key, "ascending"), ("label", "ascending")])
    return fit([np.asarray(s.values) for s in found["slots"]], found["label"].to_numpy())


def score(text: Column | str, model: FactorizationMachine) -> Column:
    """Chance between 0 and 1 that a text has label 1. Null and empty texts get that of a text without terms."""
    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts.to_pylist()), pa.float64())

    return chance(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of the labels of four fifths: doc_id, held_out, score, predicted."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
