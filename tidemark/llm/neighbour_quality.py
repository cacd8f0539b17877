"""Text quality by the labels of the most similar labelled texts.

Terms are word shapes (letter case, digits, attached signs) and repetitions,
which tell running text from markup, shouting and filler in any language.  A
singular value decomposition of the weighted terms of a bounded labelled sample
gives a small latent space; every text is compared with every labelled vector
there, and its nearest neighbours vote with their cosine similarity.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import Cache, bounded_sample, whole_text

TERMS = 1024
#: Terms that aren't word shapes: a word again right after itself, a word seen before, a repeated line.
AGAIN, SEEN, LINE = range(3)
NEIGHBOURS = 15
BLOCK = 1024


def shape(word: str) -> int:
    """A bucket for a word's form: ``Don't`` and ``Can't`` share one, ``DON'T!!`` has another."""
    form = re.sub(r"[^\W\d_]+", lambda m: "a" if m[0].islower() else "A" if m[0].isupper() and len(m[0]) > 1 else "Aa", word)
    return 3 + crc32(re.sub(r"\d+", "0", form)[:12].encode()) % (TERMS - 3)


@lru_cache(maxsize=1)
def _shapes() -> Cache:
    return Cache(shape)


def terms(text: str) -> np.ndarray:
    """Counts of a whole text's terms, damped and scaled to its length."""
    words = text.split()
    if not words:
        return np.zeros(TERMS, dtype=np.float32)
    counts = np.bincount(np.fromiter(map(_shapes().__getitem__, words), dtype=np.int64, count=len(words)), minlength=TERMS).astype(np.float32)
    lines = [x for x in text.split("\n") if x.strip()]
    counts[AGAIN] = sum(map(str.__eq__, words, words[1:]))
    counts[SEEN] = max(0, len(words) - len(set(words)) - len(words) // 2)
    counts[LINE] = (len(lines) - len(set(lines))) * len(words) / len(lines)
    return np.sqrt(counts / len(words))


@dataclass
class NeighbourModel:
    """Labelled texts in the latent space; an empty model scores every text with ``prior``."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    prior: float

    def place(self, counts: np.ndarray) -> np.ndarray:
        latent = (counts * self.weights) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(counts), self.prior)
        similar = self.place(counts) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        say = np.maximum(np.take_along_axis(similar, near, axis=1), 0) ** 4 * self.votes[near] + 1e-12
        found = (say * self.labels[near]).sum(axis=1) / say.sum(axis=1)
        return np.where(counts.any(axis=1), found, self.prior)


def fit(counts: np.ndarray, labels: np.ndarray, shares: dict[int, float], dimensions: int = 32) -> NeighbourModel:
    """Weight the terms by rarity, find the latent axes, and give each class the say of its true share."""
    if not len(labels):
        return NeighbourModel(np.ones(TERMS), np.zeros((TERMS, 1)), np.zeros((0, 1)), labels, labels, shares.get(1, 0.5))
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    _, axes = np.linalg.eigh((counts * weights).T @ (counts * weights))
    model = NeighbourModel(weights, axes[:, -dimensions:], np.zeros((0, 1)), labels, labels, shares.get(1, 0.0))
    model.vectors = model.place(counts)
    model.votes = np.array([shares[int(y)] / (labels == y).mean() for y in labels])
    return model


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1500, key: str = "doc_id", text: str = "text", label: str = "quality") -> NeighbourModel:
    """Fit on at most about ``per_class`` labelled texts of each class (0 and 1); ``labels`` holds the keys to learn from."""
    labels = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}

    @F.pandas_udf("array<float>")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([terms(t) for t in texts], dtype=object)

    chosen = F.broadcast(bounded_sample(labels, "label", "key", per_class))
    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key")
    found = rows.select("key", "label", counted(whole_text("text")).alias("terms")).toPandas().sort_values(["key", "label"])
    matrix = np.stack(found["terms"]).astype(np.float64) if len(found) else np.zeros((0, TERMS))
    return fit(matrix, found["label"].to_numpy(), {k: n / sum(counts.values()) for k, n in counts.items()})


def score(docs: DataFrame, model: NeighbourModel, text: str = "text", to: str = "score") -> DataFrame:
    """Add the share of votes for label 1 among each whole text's nearest labelled texts.

    Texts that are null or have no word get the share of label 1 among all labels.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        blocks = [texts.iloc[i : i + BLOCK] for i in range(0, len(texts), BLOCK)]
        return pd.Series(np.concatenate([np.zeros(0), *(sent.value.score(np.stack([terms(t or "") for t in b])) for b in blocks)]))

    return docs.withColumn(to, scored(whole_text(text)))
