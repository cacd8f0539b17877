"""Toxic text, learned from many weak voters.

Signs of toxicity are words and word beginnings that occur mostly in texts marked
toxic.  They are gathered into voters that each speak up on nearly all such texts,
whatever their language, so that a rare language's signs count as much as a common
one's; a few patterns of aggressive writing vote too.  A generative label model
estimates how often each voter speaks up on toxic and on clean texts, and how
far voters repeat one another, without a look at the given marks; so a wrong mark
changes no label.  A linear classifier on the single signs is then trained on its
posterior labels.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import bounded_sample, whole_text
from tidemark.session import checkpoint_dir

WORDS = regex.compile(r"\p{L}+")
#: Word beginnings of these lengths can become signs; so can whole words, written with END,
#: and beginnings that a text uses densely: at least twice and for DENSE_SHARE of its words.
BEGINNINGS = (4, 5, 6, 7)
END, DENSE = "$", "+"
DENSE_SHARE = 0.004
#: How many times marked texts are covered by signs.  The first covers, of the commonest signs, are the voters;
#: the later ones only help the classifier.
COVERS, VOTERS = 12, 6
#: Surprise that a sign must add to its cover.
LEAST_GAIN = 10
#: Voters that must speak up for a text to count as toxic when the label model starts.
FIRST_VOTES = 3
PATTERNS = {
    "shouting": regex.compile(r"\b\p{Lu}{4,}(?:\W+\p{Lu}{4,}){2}"),
    "exclaiming": regex.compile(r"!{2,}"),
    "addressing": regex.compile(r"\b(?:you are|you're|shut up|du bist|tu es|eres)\b", regex.I),
}


def word_terms(text: str) -> list[str]:
    words = WORDS.findall(text.lower())
    begun = Counter(w[:n] for w in words for n in BEGINNINGS if len(w) >= n)
    dense = max(2, DENSE_SHARE * len(text.split()))
    return [*begun, *(w + DENSE for w, n in begun.items() if n >= dense), *{w + END for w in words if len(w) >= BEGINNINGS[0]}]


@dataclass
class ToxicityModel:
    """Terms and patterns with their weights in a linear classifier."""

    terms: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(PATTERNS)))
    bias: float = -2.0

    def __post_init__(self):
        self.automaton = None

    def __getstate__(self):
        return self.__dict__ | {"automaton": None}

    def voters(self, text: str) -> list[int]:
        """Places of the signs that the text holds: terms first, then patterns."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for i, term in enumerate(self.terms):
                word = term.rstrip(END + DENSE)
                self.automaton.add_word(word, (*self.automaton.get(word, ()), (i, len(word), term[-1])))
            self.automaton.make_automaton()
        lower, found = text.lower(), Counter()
        for end, terms in self.automaton.iter(lower) if self.terms else ():
            for i, length, kind in terms:
                start = end - length
                if (start < 0 or not lower[start].isalpha()) and not (kind == END and end + 1 < len(lower) and lower[end + 1].isalpha()):
                    found[i] += 1
        dense = max(2, DENSE_SHARE * len(text.split())) if found else 2
        said = sorted(i for i, n in found.items() if n >= dense or self.terms[i][-1] != DENSE)
        return said + [len(self.terms) + i for i, p in enumerate(PATTERNS.values()) if p.search(text)]

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-(self.bias + self.weights[self.voters(text)].sum()))))


def cover(held: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The cover that each term belongs to, or -1, from the terms that texts hold (rows of truth values).

    A cover is filled with the term that says most about the marked texts it
    doesn't reach yet, less the clean ones it is in, until no term adds much.  So terms that mark the same
    texts go to different covers, and none is crowded out by those of other texts.
    """
    said, wrong, of = held[toxic], held[~toxic].sum(axis=0), np.full(held.shape[1], -1)
    rates = [(held[t].sum(axis=0) + 0.5) / (t.sum() + 1) for t in (toxic, ~toxic)]
    surprise = np.log(rates[0] / rates[1])
    for i in range(COVERS if len(of) else 0):
        open_texts = np.ones(len(said), dtype=bool)
        while True:
            gain = np.where(of < 0, (said[open_texts].sum(axis=0) - wrong) * surprise, 0)
            best = int(gain.argmax())
            if gain[best] <= LEAST_GAIN:
                break
            of[best] = i
            open_texts &= ~said[:, best]
    return of


def posterior_labels(votes: np.ndarray, rounds: int = 40) -> np.ndarray:
    """The chance that each text is toxic, from the voters alone (rows of 0 and 1).

    Expectation maximisation estimates every voter's rate on toxic and clean
    texts; silence is evidence too.  What a voter says is divided by the root of
    its summed correlations with the voters, itself included, on texts of the
    same class, as the spread of a sum of equal voters grows with that root.
    """
    chance = np.where(votes.sum(axis=1) >= FIRST_VOTES, 0.95, 0.05)
    for _ in range(rounds):
        rates, sizes = [], []
        for share in (1 - chance, chance):
            sizes.append(share.sum())
            rates.append((share @ votes + 0.5 * votes.mean(axis=0) + 1e-3) / (share.sum() + 0.5 + 2e-3))
        spread = votes - np.outer(1 - chance, rates[0]) - np.outer(chance, rates[1])
        spread /= np.maximum(np.sqrt((spread**2).sum(axis=0)), 1e-9)
        say = 1 / np.sqrt(np.maximum(1, np.where((r := spread.T @ spread) > 0.1, r, 0).sum(axis=1)))
        odds = votes * (np.log(rates[1]) - np.log(rates[0])) + (1 - votes) * (np.log1p(-rates[1]) - np.log1p(-rates[0]))
        evidence = odds @ say + np.log(sizes[1] + 1) - np.log(sizes[0] + 1)
        chance = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
    return chance


def fit_linear(votes: np.ndarray, chance: np.ndarray, ridge: float = 1e-4, steps: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method, both classes weighing the same."""
    x = np.column_stack([votes, np.ones(len(votes))])
    penalty = np.append(np.full(votes.shape[1], ridge), ridge / 100)
    say = chance / max(chance.sum(), 1e-9) + (1 - chance) / max((1 - chance).sum(), 1e-9)
    say /= say.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (say * (p - chance)) + penalty * weights
        curve = (x.T * (say * np.maximum(p * (1 - p), 1e-4))) @ x + np.diag(penalty)
        weights -= np.linalg.solve(curve, slope)
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1200, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Find signs and fit the classifier on at most about ``per_class`` texts of each class (0 and 1).

    A term can become a sign if its excess among texts marked toxic is far beyond
    chance; the marks serve for nothing but the choice of signs.  Without labelled texts of both classes the model scores every text low.
    """
    checkpoint_dir(docs.sparkSession)
    labels = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic"))
    chosen = F.broadcast(bounded_sample(labels, "toxic", "key", per_class))
    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key").checkpoint()
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return pd.Series([word_terms(t) for t in texts], dtype=object)

    held = rows.select("toxic", F.explode(split(whole_text("text"))).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    )
    bad, good = (F.col("bad") + 0.5) / (sizes[1] + 1), (F.col("good") + 0.5) / (sizes[0] + 1)
    surprise = F.col("bad") * F.log(bad / good)
    signs = held.where((surprise > 25) & (bad > 5 * good)).select("term").collect()
    model = ToxicityModel(sorted(r.term for r in signs))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<int>")
    def said(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.voters(t) for t in texts], dtype=object)

    found = rows.select("key", "toxic", said(whole_text("text")).alias("signs")).toPandas().sort_values(["key", "toxic"])
    holds = np.zeros((len(found), len(model.terms) + len(PATTERNS)), dtype=bool)
    for i, places in enumerate(found["signs"]):
        holds[i, places] = True
    terms, patterns = np.split(holds, [len(model.terms)], axis=1)
    covers = cover(terms, found["toxic"].to_numpy() == 1)
    voters = [terms[:, covers == i].any(axis=1) for i in range(VOTERS)]
    chance = posterior_labels(np.column_stack([*voters, patterns]).astype(float))
    kept = np.flatnonzero(covers >= 0)
    model = ToxicityModel([model.terms[i] for i in kept])
    model.weights, model.bias = fit_linear(np.column_stack([terms[:, kept], patterns]).astype(float), chance)
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", to: str = "score") -> DataFrame:
    """Add each whole text's toxicity from 0 to 1; null and empty texts get the score of a text without any sign of it."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.score(t or "") for t in texts], dtype="float64")

    return docs.withColumn(to, scored(whole_text(text)))
