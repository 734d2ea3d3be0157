"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams.

Fitted by FTRL-proximal: every coordinate has its own learning rate, and the
L1 penalty leaves most weights at exactly zero, so the model that travels to
the executors is a short list of (coordinate, weight).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.llm.samples import labelled_sample

HASH_BITS = 20
STEM = 4
_WORD = re.compile(r"[^\W_]+")
#: Odd multipliers that tell the members of a word pair, and kinds of pairs, apart.
_NEXT, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class _WordHashes(dict):
    """Hash of each word, remembered for the most frequent part of a text."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word.encode())
        if len(self) < 200_000:
            self[word] = value
        return value


def hashed_features(text: str | None, hashes: dict[str, int]) -> np.ndarray:
    """Distinct coordinates of a text's words, their stems (the first letters),
    word pairs and pairs that skip one word."""
    words = _WORD.findall((text or "").lower())
    one = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    stems = np.fromiter([hashes[w[:STEM]] for w in words], np.uint64, len(words))
    pairs = one[:-1] * _NEXT + one[1:]
    skips = one[:-2] * _SKIP + one[2:]
    every = np.concatenate((one, stems * _SKIP, pairs * _NEXT, skips * _NEXT)) >> np.uint64(64 - HASH_BITS)
    return np.unique(every.astype(np.int32))


@dataclass
class ToxicityModel:
    """Non-zero weights by coordinate, and the intercept."""

    coordinates: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << HASH_BITS)
        table[self.coordinates] = self.weights
        return table


def fit_ftrl(
    features: list[np.ndarray],
    labels: np.ndarray,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 6.0,
    l2: float = 1.0,
    updates: int = 40_000,
) -> ToxicityModel:
    """FTRL-proximal over the examples in their given order, in as many passes
    as make ``updates``.

    Without examples of both labels the model gives every text the same
    score: the labelled share, or 0.5 without any label.
    """
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    intercept, seen = float(np.log(share / (1 - share))), 1.0
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), intercept)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(
            np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2)
        )

    for _ in range(-(-updates // len(labels))):
        for at, label in zip(features, labels):
            w = weights(z[at], n[at])
            slope = 1 / (1 + np.exp(-np.clip(w.sum() + intercept, -35, 35))) - label
            rate = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / alpha
            z[at] += slope - rate * w
            n[at] += slope * slope
            seen += slope * slope
            intercept -= alpha * slope / np.sqrt(seen)
    final = weights(z, n)
    kept = np.flatnonzero(final)
    return ToxicityModel(kept.astype(np.int32), final[kept], float(intercept))


def fit_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, max_rows: int = 8_000) -> ToxicityModel:
    """Fit on at most ``max_rows`` rows of ``labels`` (``doc_id``, ``toxic``).

    Texts travel, since their coordinates are several times as large.
    """
    sample = labelled_sample(docs, labels, "toxic", held_out, max_rows, max_chars=20_000_000)
    hashes = _WordHashes()
    return fit_ftrl([hashed_features(t, hashes) for t in sample.text], sample.label.to_numpy(int))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, score, predicted)`` of every row, from its whole text alone.

    ``predicted`` is 1 from ``threshold`` on.  Null and empty texts get the
    score of the intercept.  Other columns are ignored; repeated rows give
    repeated results.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        table, hashes = model.dense(), _WordHashes()
        sums = [table[hashed_features(t, hashes)].sum() for t in texts]
        margin = np.clip(np.array(sums, dtype=float) + model.intercept, -35, 35)
        return pd.Series(1 / (1 + np.exp(-margin)))

    scored = docs.select("doc_id", score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
