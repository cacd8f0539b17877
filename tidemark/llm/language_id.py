"""Language identification from averaged embeddings of hashed subwords.

A text's vector is the mean of the embeddings of its letter runs of three and
four characters, word ends included; a linear softmax names the language.
Embeddings and softmax are trained together by stochastic gradient descent on a
bounded sample.  Confidence is calibrated on a part of the sample kept apart,
which also sets the confidence below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import bounded_sample, code_points, whole_text

BUCKETS = 1 << 15
LENGTHS = (3, 4)
BLOCK = 1 << 19
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def subwords(text: str) -> Iterator[np.ndarray]:
    """Buckets of all subwords of a text, in blocks."""
    text = text.lower()
    for at in range(0, len(text), BLOCK):
        codes = code_points(text[at : at + BLOCK])
        codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]]).astype(np.uint32)
        for n in LENGTHS:
            size = len(codes) - n + 1
            if size <= 0:
                continue
            hashed, inside = np.full(size, n, dtype=np.uint32), np.ones(size, dtype=bool)
            for i in range(n):
                part = codes[i : i + size]
                hashed = (hashed ^ part) * np.uint32(0x01000193)
                if 0 < i < n - 1:
                    inside &= part != 0
            yield (hashed[inside] >> np.uint32(9)) & np.uint32(BUCKETS - 1)


@dataclass
class LanguageModel:
    """Scores per bucket and language, with the confidence below which a text is rejected."""

    languages: list[str] = field(default_factory=list)
    table: np.ndarray | None = None
    bias: np.ndarray | None = None
    least_confidence: float = 0.0

    def predict(self, text: str) -> tuple[str, float, bool]:
        total, count = 0.0, 0
        for buckets in subwords(text) if self.languages else ():
            total, count = total + self.table[buckets].sum(axis=0, dtype=np.float64), count + len(buckets)
        if not count:
            return UNKNOWN, 0.0, False
        p = softmax(total / count + self.bias)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] >= self.least_confidence)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(examples: list[tuple[np.ndarray, np.ndarray, str]], dimensions: int = 16, epochs: int = 6, precision: float = 0.99, unsure: float = 0.01, seed: int = 7) -> LanguageModel:
    """Train on ``(buckets, weights, language)``; a fifth of the examples serves calibration only.

    Each text is also learned from a random handful of its subwords, so that
    short texts are recognised too.  A text is rejected below the smallest
    confidence from which the calibration texts reach ``precision``, and where it
    is less sure than all but a few (``unsure``) of those recognised correctly.
    If no confidence reaches the precision, every text is rejected.
    """
    languages = sorted({e[2] for e in examples})
    if not languages:
        return LanguageModel()
    rng = np.random.default_rng(seed)
    embeddings = rng.uniform(-0.5, 0.5, (BUCKETS, dimensions)).astype(np.float32)
    weights, bias = np.zeros((dimensions, len(languages)), dtype=np.float32), np.zeros(len(languages), dtype=np.float32)

    def handful(buckets, share):
        few = rng.choice(len(buckets), size=min(len(buckets), int(rng.integers(3, 40))), p=share / share.sum())
        return buckets[few], np.full(len(few), 1 / len(few), dtype=np.float32)

    held = rng.random(len(examples)) < 0.2 if len(examples) >= 20 else np.zeros(len(examples), dtype=bool)
    texts = [(b, (w / w.sum()).astype(np.float32), languages.index(lang)) for b, w, lang in examples]
    learned, kept = [t for t, h in zip(texts, held) if not h], [t for t, h in zip(texts, held) if h]
    steps, done = epochs * 2 * len(learned), 0
    for _ in range(epochs):
        for i in rng.permutation(len(learned)):
            b, w, y = learned[i]
            for buckets, share in ((b, w), handful(b, w)):
                rate = 1.0 * (1 - done / steps) + 0.01
                done += 1
                v = share @ embeddings[buckets]
                error = softmax(v @ weights + bias)
                error[y] -= 1
                step = weights @ error
                weights -= rate * np.outer(v, error)
                bias -= 0.1 * rate * error
                np.subtract.at(embeddings, buckets, rate * len(buckets) ** 0.5 * share[:, None] * step)
    check = kept or learned
    logits = np.array([s @ embeddings[b] @ weights + bias for b, w, _ in check for b, s in ((b, w), handful(b, w))])
    truth = np.repeat([y for *_, y in check], 2)
    loss = {t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in np.geomspace(0.05, 20, 60)}
    heat = min(loss, key=loss.get)
    p = softmax(logits / heat)
    confidence, right = p.max(axis=1), p.argmax(axis=1) == truth
    order = np.argsort(-confidence)
    good = np.flatnonzero(np.cumsum(right[order]) >= precision * np.arange(1, len(order) + 1))
    least = max(float(confidence[order[good[-1]]]), float(np.quantile(confidence[right], unsure))) if len(good) else np.inf
    return LanguageModel(languages, (embeddings @ weights / heat).astype(np.float32), bias / heat, least)


def train(docs: DataFrame, per_language: int = 400, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Fit on at most about ``per_language`` texts of each language named in ``docs``."""

    @F.pandas_udf("buckets array<int>, counts array<int>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        found = [np.unique(np.concatenate([np.zeros(0, np.uint32), *subwords(t)]), return_counts=True) for t in texts]
        return pd.DataFrame({"buckets": [b.astype("i4") for b, _ in found], "counts": [c.astype("i4") for _, c in found]})

    rows = bounded_sample(docs.where(F.col(text).isNotNull()).select(key, text, F.col(language).cast("string").alias("lang")), "lang", key, per_language)
    found = rows.select(key, "lang", counted(whole_text(text)).alias("x")).select(key, "lang", "x.*").toPandas().sort_values([key, "lang"])
    return fit([(np.asarray(b), np.asarray(c, dtype=np.float64), lang) for b, c, lang in zip(found["buckets"], found["counts"], found["lang"]) if len(b)])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (calibrated confidence, 0 to 1) and ``reliable`` (false: rejected) for each whole text.

    A text that is null or has no letter gets ``und``, 0 and false.  Existing columns of these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, reliable boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sent.value.predict(t or "") for t in texts], columns=["lang", "score", "reliable"])

    others = [c for c in docs.columns if c not in ("lang_pred", "score", "reliable")]
    found = docs.withColumn("_predicted", predicted(whole_text(text)))
    return found.select(*others, F.col("_predicted.lang").alias("lang_pred"), "_predicted.score", "_predicted.reliable")
