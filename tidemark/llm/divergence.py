"""Rule-based text quality by how far a text's make-up is from that of its language.

References are the mix of character classes and the shares of the most common
words in all texts of each language.  A text is compared with the reference
that is closest to it, by Jensen-Shannon distance (0 for equal mixes, 1 for
mixes with nothing in common).  Short texts give noisy shares: the largest
word distance that passes rises as texts get shorter, and characters are only
compared from a smallest number of letters.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import code_points, whole_text

CLASSES = ("lower", "upper", "digit", "space", "stop", "mark", "symbol", "other")
SYMBOLS = "#*$%&|<>"
COMMON_WORDS = 48
#: Characters of different words that a task counts before it hands its counts on.
TABLE = 2 << 20
BLOCK = 1 << 20


@dataclass(frozen=True)
class Thresholds:
    """Largest distances that pass.

    Chance alone adds about a constant over the number of words to the square
    of a text's word distance; ``word_noise`` is that constant.
    """

    characters: float = 0.28
    words: float = 0.39
    word_noise: float = 2.5
    least_letters: int = 100

    def most_words(self, n_words: int) -> float:
        """The largest word distance that passes for a text of ``n_words`` words."""
        return (self.words**2 + self.word_noise / n_words) ** 0.5


@lru_cache(maxsize=1)
def _class_of() -> np.ndarray:
    table = np.full(0x110000, CLASSES.index("other"), dtype=np.uint8)
    for point in range(0x3000):
        c = chr(point)
        kind = unicodedata.category(c)
        name = (
            "symbol" if c in SYMBOLS or kind[0] == "S"
            else "space" if c.isspace()
            else "upper" if kind == "Lu"
            else "lower" if kind[0] in "LM"
            else "digit" if kind[0] == "N"
            else "stop" if c in ".,"
            else "mark" if kind[0] == "P"
            else "other"
        )
        table[point] = CLASSES.index(name)
    return table


def character_mix(text: str) -> np.ndarray:
    mix = np.zeros(len(CLASSES))
    for at in range(0, len(text), BLOCK):
        mix += np.bincount(_class_of()[code_points(text[at : at + BLOCK])], minlength=len(CLASSES))
    return mix


def repeated_words(words: list[bytes], length: int = 8) -> int:
    """How many words lie in runs of ``length`` words that the text holds twice or more."""
    if len(words) < length:
        return 0
    numbers: dict[bytes, int] = {}
    runs = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    if len(numbers) > len(words) - length:
        return 0
    width = 1
    while width < length:  # number the runs of twice the length by their halves
        runs = np.unique(runs[:-width] * len(words) + runs[width:], return_inverse=True)[1]
        width *= 2
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    found = np.flatnonzero(np.bincount(runs)[runs] > 1)
    np.add.at(inside, found, 1)
    np.add.at(inside, found + length, -1)
    return int((np.cumsum(inside) > 0).sum())


def base_measures(text: str, words: list[bytes]) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    spaces = sum(text.count(c) for c in " \t\n\v\f\r")
    return len(words), len(text) - spaces, sum(text.count(c) for c in SYMBOLS), len(lines) - len(set(lines)), repeated_words(words)


def distance(mix: np.ndarray, references: np.ndarray) -> float:
    """The smallest Jensen-Shannon distance from a mix to one of the references, both as counts or shares."""
    p, q = mix / mix.sum(), references
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return float(np.sqrt(np.clip(parts.sum(axis=1) / 2, 0, 1).min()))


def language_references(docs: DataFrame, text: str = "text", language: str = "lang") -> dict[str, dict]:
    """Character mix and common words of each language, from all texts that name one.

    Every word counts. Tasks add up their texts and hand on what they have
    whenever their table of words is full, so the result doesn't depend on how
    texts are dealt to tasks and batches.
    """

    def rows(found: dict[str, tuple[np.ndarray, Counter]]) -> pd.DataFrame:
        out = []
        for lang, (mix, words) in found.items():
            out += [(lang, "class", c, int(n)) for c, n in zip(CLASSES, mix)] + [(lang, "all", "", sum(words.values()))]
            out += [(lang, "word", w, n) for w, n in words.items()]
        return pd.DataFrame(out, columns=["lang", "kind", "name", "n"])

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, tuple[np.ndarray, Counter]] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                mix, words = found.setdefault(lang, (np.zeros(len(CLASSES)), Counter()))
                for t in texts:
                    mix += character_mix(t)
                    words.update(t.lower().split())
            if sum(len(w) for _, words in found.values() for w in words) > TABLE:
                yield rows(found)
                found = {}
        if found:
            yield rows(found)

    counts = (
        docs.where(F.col(text).isNotNull() & F.col(language).isNotNull())
        .select(F.col(language).alias("lang"), whole_text(text).alias("text"))
        .mapInPandas(counted, "lang string, kind string, name string, n long")
        .groupBy("lang", "kind", "name")
        .agg(F.sum("n").alias("n"))
    )
    top = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "name"))
    found: dict[str, dict] = {}
    for r in counts.withColumn("rank", top).where(F.col("rank") <= COMMON_WORDS).collect():
        found.setdefault(r.lang, {"class": {}, "word": {}, "all": {}})[r.kind][r.name] = r.n
    return {k: v for k, v in found.items() if sum(v["class"].values()) and v["all"].get("")}


def judge(docs: DataFrame, references: dict[str, dict], thresholds: Thresholds = Thresholds(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure every whole text and say whether to keep it.

    Returns the key, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 20 words, or
    over 30 % of them in repeated runs), ``kept``, and the two distances (null
    where the base rules fail, or a text has too few letters to compare characters).  A null text counts as empty.
    Without references, only the base rules count.
    """
    classes = np.array([[r["class"].get(c, 0) for c in CLASSES] for r in references.values()], dtype=float)
    common = sorted({w for r in references.values() for w in r["word"]})
    shares = np.array([[r["word"].get(w, 0) / r["all"][""] for w in common] for r in references.values()])
    if references:
        classes /= classes.sum(axis=1, keepdims=True)
        shares = np.column_stack([shares, 1 - shares.sum(axis=1)])
    place = {w: i for i, w in enumerate(common)}

    def measured(t: str) -> tuple:
        words = t.encode().split()
        base = base_measures(t, words)
        failed = base[0] < 20 or 100 * base[4] > 30 * base[0]
        by_characters = by_words = None
        if references and not failed:
            mix = character_mix(t)
            if mix[:2].sum() >= thresholds.least_letters:
                by_characters = distance(mix, classes)
            own = np.zeros(len(common) + 1)
            for w, n in Counter(t.lower().split()).items():
                own[place.get(w, -1)] += n
            by_words = distance(own, shares)
        kept = not failed and (by_characters or 0) <= thresholds.characters and (by_words or 0) <= thresholds.most_words(base[0])
        return (*base, failed, kept, by_characters, by_words)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"]
    kinds = ["long"] * 5 + ["boolean"] * 2 + ["double"] * 2

    @F.pandas_udf(", ".join(f"{n} {k}" for n, k in zip(names, kinds)))
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measured(t or "") for t in texts], columns=names)

    return docs.select(F.col(key), measures(whole_text(text)).alias("measures")).select(key, "measures.*")
