"""Text-quality classifier: logistic regression over hashed word n-grams, trained with FTRL-proximal.

Features are the words, punctuation runs and adjacent pairs of a text, hashed
into a fixed number of slots and weighted by their share of the text, so long
and short texts are on one scale.  A pair's hash is the difference of its two
word hashes: a word repeated at once always lands in the same slot, which lets
the model learn about stuttering text whatever the word is.

Training runs on a bounded sample of labelled texts; scoring reads every text
whole and is one sparse dot product per text, next to the row it belongs to.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscore.llm.words import WordHashes

_TOKENS = re.compile(r"\w+|[^\w\s]+")

SLOT_BITS = 18
# Bounds of the training sample: labelled texts, and characters of the longest one taken.
TRAINING_TEXTS = 8_000
TRAINING_CHARS = 50_000


def features(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Slots of every word and adjacent pair of ``text``, repeats included."""
    words = hashes.of(_TOKENS.findall(text or ""))
    slots = np.concatenate([words, words[1:] - words[:-1] + np.uint64(1)])
    return (slots * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, slots: np.ndarray) -> float:
        """Probability of good quality; a text without words gets the model's prior."""
        margin = self.bias + (float(self.weights[slots].mean()) if len(slots) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


def train(
    samples: list[np.ndarray], labels: list[int], epochs: int = 4, alpha: float = 40.0, l1: float = 1e-4, l2: float = 1e-3
) -> QualityModel:
    """Follow-the-regularised-leader: every weight has its own step size, and weak ones stay zero."""
    size = 1 << SLOT_BITS
    z, n, w = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    prepared = []
    for slots in samples:
        index, counts = np.unique(slots, return_counts=True)
        # The last coordinate is the bias, present in every text.
        prepared.append((np.append(index, size), np.append(counts / max(len(slots), 1), 0.1)))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(prepared)):
            index, value = prepared[i]
            zi, ni = z[index], n[index]
            wi = np.where(np.abs(zi) <= l1, 0.0, -(zi - np.sign(zi) * l1) / (l2 + (0.01 + np.sqrt(ni)) / alpha))
            w[index] = wi
            margin = np.clip(wi @ value, -35, 35)
            gradient = (1 / (1 + np.exp(-margin)) - labels[i]) * value
            squared = gradient * gradient
            z[index] = zi + gradient - (np.sqrt(ni + squared) - np.sqrt(ni)) / alpha * wi
            n[index] = ni + squared
    final = np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / (l2 + (0.01 + np.sqrt(n)) / alpha))
    return QualityModel(final[:-1].astype(np.float32), float(final[-1] * 0.1))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_texts: int = TRAINING_TEXTS,
) -> QualityModel:
    """Train on at most ``max_texts`` labelled texts of up to ``TRAINING_CHARS`` characters.

    The texts are those whose ids come first in hash order.  An id labelled
    more than once counts as good only if every label says so; rows with a NULL
    id, text or label are skipped.  Without any labelled text the model scores
    every text 0.5.
    """
    wanted = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.min(F.col(label_col).cast("int")).alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_texts)
    )
    texts = documents.where(F.length(text_col) <= TRAINING_CHARS).select(
        F.col(id_col).alias("_id"), F.col(text_col).alias("_text")
    )

    @F.pandas_udf("binary")
    def slots_of(column: pd.Series) -> pd.Series:
        hashes = WordHashes()
        return column.map(lambda text: features(text, hashes).tobytes())

    # At most max_texts ids are broadcast and as many texts' feature slots collected.
    rows = texts.join(F.broadcast(wanted), "_id").dropDuplicates(["_id"]).select("_id", "_label", slots_of("_text").alias("_slots"))
    rows = sorted(rows.collect(), key=lambda row: row["_id"])
    return train([np.frombuffer(row["_slots"], np.int32) for row in rows], [int(row["_label"] > 0) for row in rows])


def quality_score(documents: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """Score of each row's text between 0 and 1, higher for good quality; NULL counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        hashes, fitted = WordHashes(), shared.value
        return pd.Series([fitted.score(features(text, hashes)) for text in column], dtype="float64")

    return score(F.col(text_col))
