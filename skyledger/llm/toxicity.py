"""Toxicity scores from a logistic regression over hashed word n-grams, trained with FTRL-proximal.

FTRL-proximal keeps a learning rate for every weight, and its L1 term leaves most weights at exactly zero.
What remains is a few thousand numbers, small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from skyledger.llm.words import hashed_words, lower, n_grams

#: Weights are addressed by this many bits of a feature's hash.
BITS = 20
#: At most this many labelled documents are learned from; they are chosen by a hash of their id.
TRAINING_ROWS = 20_000
_ALPHA, _BETA, _L1, _L2, _PASSES = 0.3, 1.0, 2.0, 0.1, 3
#: Inflected forms share the feature of their first letters.
_STEM = 4


def features(text: str | None) -> np.ndarray:
    """Distinct features of a text: its words, their stems, word pairs, and pairs with one word between.

    The first feature is the same for all texts and carries the model's bias.
    """
    starts, ends, words = hashed_words(text)
    points = np.frombuffer(lower(text or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    stems = np.zeros(len(words), dtype=np.uint64)
    for k in range(_STEM):
        at = starts + k
        letter = np.where(at < ends, points[np.minimum(at, max(len(points) - 1, 0))] if len(points) else 0, 0)
        stems = stems << np.uint64(16) | letter.astype(np.uint64) & np.uint64(0xFFFF)
    kinds = [n_grams(words, (0,)), n_grams(stems, (0,)) + np.uint64(1), n_grams(words, (0, 1)), n_grams(words, (0, 2))]
    hashed = np.concatenate(kinds) >> np.uint64(64 - BITS)
    return np.unique(np.r_[np.uint64(0), hashed]).astype(np.int32)


def fit(rows: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights learned from (features, label) pairs, in a few passes over them in the order given."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        free = np.sign(z[at]) * _L1 - z[at]
        return np.where(np.abs(z[at]) > _L1, free / ((_BETA + np.sqrt(n[at])) / _ALPHA + _L2), 0.0)

    for _ in range(_PASSES):
        for at, label in rows:
            now = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(now.sum(), -35, 35))) - label
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / _ALPHA * now
            n[at] += slope * slope
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn weights from the documents (doc_id, text) that `labels` (doc_id, toxic) marks 0 or 1.

    The sample is bounded, so it is learned by one task, in the order of the ids' hash; only the non-zero
    weights come back. Without any label all weights are zero and every text scores 0.5.
    """
    chosen = (
        labels.where("toxic in (0, 1)")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("turn"))
        .orderBy("turn", "doc_id", "toxic")
        .limit(training_rows)
    )
    make = F.pandas_udf(lambda texts: texts.map(features), "array<int>")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "turn", "doc_id", "toxic", make("text").alias("features")
    )

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(f, y) for b in batches for f, y in zip(b["features"], b["toxic"])]
        weights = fit(rows)
        kept = np.flatnonzero(weights)
        yield pd.DataFrame({"at": kept, "weight": weights[kept]})

    weights = np.zeros(1 << BITS, dtype=np.float32)
    in_turn = sample.repartition(1).sortWithinPartitions("turn", "doc_id", "toxic")
    found = in_turn.select("features", "toxic").mapInPandas(learn, "at int, weight double").toPandas()
    weights[found["at"].to_numpy(dtype=np.int64)] = found["weight"]
    return weights


def toxicity(text: Column, weights: np.ndarray) -> Column:
    """Score from 0 to 1 of whole texts; null and empty texts get the score of no words."""
    kept = np.flatnonzero(weights)
    values = weights[kept]

    def score(texts: pd.Series) -> pd.Series:
        table = np.zeros(1 << BITS, dtype=np.float32)
        table[kept] = values
        sums = texts.map(lambda t: float(table[features(t)].sum())).astype("float64")
        return 1 / (1 + np.exp(-sums.clip(-35, 35)))

    return F.pandas_udf(score, DoubleType())(text)
