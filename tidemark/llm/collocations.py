"""Phrases whose words occur together far more often than apart.

Counts of all phrases come from suffix trees over words, cut off at the longest
phrase.  No tree is built whole: the suffixes are partitioned by the words they
begin with.  First words are gathered into groups of about ``SUBTREE`` suffixes,
and a first word with more suffixes than fit is extended by the word after it.
Each group's subtrees are then built on their own.  Their leaves carry how often
a suffix occurs, and a phrase occurs as often as the leaves below it together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import whole_text
from tidemark.llm.words import joined_codes, word_slices
from tidemark.session import checkpoint_dir

#: Characters that end a piece of text, which no phrase crosses, and those between words.
PIECE_ENDS, BETWEEN = b".,;:!?\n\x0b\x0c\r", b" \t"
#: Suffixes that one group of first words may hold.
SUBTREE = 1_000_000
LEAF = np.dtype([("first", "u8"), ("second", "u8"), ("third", "u8"), ("count", "u8")])
UNKNOWN = "und"
#: Parts in which a language's phrases are ranked before the best of all parts meet.
RANKED_PARTS = 256


def _word_counts(texts: DataFrame) -> DataFrame:
    """``(lang, word, code, n)``: how often each language uses each word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, langs = pd.factorize(batch["lang"])[::-1]
            for first, words in word_slices(batch["text"], PIECE_ENDS + BETWEEN):
                lang = langs[first + words.text]
                _, at, n = np.unique(joined_codes(words.codes, lang.astype("u8")), return_index=True, return_counts=True)
                yield pd.DataFrame({"lang": names[lang[at]], "word": words.spelled(at), "code": words.codes[at].view("i8"), "n": n})

    found = texts.mapInPandas(count, "lang string, word string, code long, n long")
    return found.groupBy("lang", "word").agg(F.first("code").alias("code"), F.sum("n").alias("n"))


def _leaves(texts: DataFrame, groups: int, long_prefixes: np.ndarray) -> DataFrame:
    """``(lang, group, leaves)``: suffixes of two and three words with their number, packed by group."""
    sent = texts.sparkSession.sparkContext.broadcast(np.sort(long_prefixes))
    ends = np.zeros(256, dtype=bool)
    ends[list(PIECE_ENDS)] = True

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        extended = sent.value
        for batch in batches:
            names, langs = pd.factorize(batch["lang"])[::-1]
            for first, words in word_slices(batch["text"], PIECE_ENDS + BETWEEN):
                if len(words.codes) < 2:
                    continue
                passed = np.concatenate([[0], np.cumsum(ends[words.data])])
                apart = passed[words.starts[1:]] > passed[words.ends[:-1]]
                one, two = words.codes[:-1], words.codes[1:]
                three = np.where(np.append(apart[1:], True), np.uint64(0), np.append(words.codes[2:], np.uint64(0)))
                one, two, three = one[~apart], two[~apart], three[~apart]
                lang = langs[first + words.text[:-1][~apart]].astype("u8")
                _, at, n = np.unique(joined_codes(one, two, three, lang), return_index=True, return_counts=True)
                one, two, three, lang = one[at], two[at], three[at], lang[at]
                place = np.searchsorted(extended, one)
                is_long = extended[np.minimum(place, len(extended) - 1)] == one if len(extended) else np.zeros(len(one), dtype=bool)
                group = np.where(is_long, joined_codes(one, two), one) % np.uint64(groups)
                order = np.lexsort((one, group, lang))
                packed = np.empty(len(order), dtype=LEAF)
                for name, column in zip(LEAF.names, (one, two, three, n)):
                    packed[name] = column[order]
                lang, group = lang[order], group[order]
                cuts = np.flatnonzero((lang[1:] != lang[:-1]) | (group[1:] != group[:-1])) + 1
                begin = np.concatenate([[0], cuts])[: len(order)]
                yield pd.DataFrame(
                    {
                        "lang": names[lang[begin].astype(int)],
                        "group": group[begin].astype("i8"),
                        "leaves": [b"".join(p[c].tobytes() for c in LEAF.names) for p in np.split(packed, cuts) if len(p)],
                    }
                )

    return texts.mapInPandas(suffixes, "lang string, group long, leaves binary")


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype="u8").reshape(4, -1)


def _merged(leaves: list[np.ndarray]) -> np.ndarray:
    """Leaves in the order of their words, equal ones added up."""
    whole = np.concatenate(leaves, axis=1)
    whole = whole[:, np.lexsort(whole[2::-1])]
    first = np.flatnonzero(np.append(True, (whole[:3, 1:] != whole[:3, :-1]).any(axis=0)))
    return np.vstack([whole[:3, first], np.add.reduceat(whole[3], first)])


def subtree_phrases(leaves: np.ndarray, least: int) -> pd.DataFrame:
    """The phrases of two and three words below a group's first words that occur ``least`` times, with their counts.

    ``start`` is how often the first two words of a phrase of three occur.
    """
    pair = np.flatnonzero(np.append(True, (leaves[:2, 1:] != leaves[:2, :-1]).any(axis=0)))
    totals = np.add.reduceat(leaves[3], pair)
    starts = np.repeat(totals, np.diff(np.append(pair, leaves.shape[1])))
    often, deep = totals >= least, (leaves[3] >= least) & (leaves[2] != 0)
    pairs, triples = leaves[:, pair[often]], leaves[:, deep]
    return pd.DataFrame(
        {
            "w1": np.concatenate([pairs[0], triples[0]]).view("i8"),
            "w2": np.concatenate([pairs[1], triples[1]]).view("i8"),
            "w3": np.concatenate([np.zeros(pairs.shape[1], dtype="u8"), triples[2]]).view("i8"),
            "a": np.concatenate([totals[often], triples[3]]).astype("i8"),
            "start": np.concatenate([totals[often], starts[deep]]).astype("i8"),
        }
    )


def _phrases(leaves: DataFrame, least: int) -> DataFrame:
    """Build each group's subtrees and read off its frequent phrases: ``(lang, w1, w2, w3, a, start)``."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, held, size = None, [], 0
        for batch in batches:
            for lang, number, data in batch.itertuples(index=False):
                if (lang, number) != group:
                    if held:
                        yield subtree_phrases(_merged(held), least).assign(lang=group[0])
                    group, held, size = (lang, number), [], 0
                held.append(_unpacked(data))
                size += held[-1].shape[1]
                if size > 2 * SUBTREE and len(held) > 1:  # many copies of the same suffixes
                    held = [_merged(held)]
                    size = held[0].shape[1] // 2
        if held:
            yield subtree_phrases(_merged(held), least).assign(lang=group[0])

    together = leaves.repartition("lang", "group").sortWithinPartitions("lang", "group")
    return together.mapInPandas(build, "w1 long, w2 long, w3 long, a long, start long, lang string")


def _score(left: str, right: str):
    """floor(1000000 * a * a / (left * right)), in decimals of 38 digits."""
    whole = "CAST({} AS DECIMAL(15, 0))".format
    return F.expr(f"(CAST(1000000 AS DECIMAL(7, 0)) * ({whole('a')} * {whole('a')})) DIV ({whole(left)} * {whole(right)})")


def collocations(docs: DataFrame, limit: int, least: int = 10, covered: int = 50, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's ``limit`` most bound phrases of two and three words.

    A phrase must occur ``least`` times.  Cut in two, it scores a * a / (l * r)
    millionths, where ``a``, ``l`` and ``r`` count the phrase and its parts; its
    weakest cut counts, the first among equals.  Phrases of which a longer
    frequent phrase makes up ``covered`` percent are left out.  Ranks go by
    score, ``a`` and then the phrase itself.

    Returns ``(lang, rank, phrase, a, l, r, n, score)``, ``n`` being the
    language's words.  Null texts are empty, a null language is ``und``, and
    repeated rows count each time.  Other columns of ``docs`` play no part.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), whole_text(text).alias("text"))
    words = _word_counts(texts).checkpoint()
    total = words.agg(F.sum("n")).first()[0] or 0
    # At most total / (SUBTREE / 4) words can be that frequent.
    frequent = words.groupBy("code").agg(F.sum("n").alias("n")).where(F.col("n") > SUBTREE // 4).select("code").toPandas()["code"]
    groups = max(1, -(-total // SUBTREE))
    phrases = _phrases(_leaves(texts, groups, frequent.to_numpy(dtype="i8").view("u8")), least).checkpoint()

    single = words.where(F.col("n") >= least).select("lang", "code", F.col("n").alias("uses"))
    pairs, triples = phrases.where("w3 = 0"), phrases.where("w3 <> 0")

    def counted(rows: DataFrame, word: str, to: str) -> DataFrame:
        return rows.join(single.select("lang", F.col("code").alias(word), F.col("uses").alias(to)), ["lang", word])

    inside = triples.select("lang", "w1", "w2", "a").union(triples.select("lang", "w2", "w3", "a"))
    longer = inside.groupBy("lang", "w1", "w2").agg(F.max("a").alias("longer"))
    alone = pairs.join(longer, ["lang", "w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    of_two = counted(counted(alone, "w1", "l"), "w2", "r").withColumn("score", _score("l", "r"))

    ends = pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("end"))
    of_three = counted(counted(triples.join(ends, ["lang", "w2", "w3"]), "w1", "head"), "w3", "tail")
    of_three = of_three.withColumn("early", _score("head", "end")).withColumn("late", _score("start", "tail"))
    early = F.col("early") <= F.col("late")
    of_three = of_three.withColumns(
        {"l": F.when(early, F.col("head")).otherwise(F.col("start")), "r": F.when(early, F.col("end")).otherwise(F.col("tail")), "score": F.least("early", "late")}
    )

    columns = ["lang", "w1", "w2", "w3", "a", "l", "r", "score"]
    best = of_two.select(columns).unionByName(of_three.select(columns)).withColumn("part", F.pmod(F.xxhash64("w1", "w2", "w3"), F.lit(RANKED_PARTS)))
    for together in (["lang", "part"], ["lang"]):
        strength = Window.partitionBy(together).orderBy(F.desc("score"), F.desc("a"))
        best = best.withColumn("place", F.rank().over(strength)).where(F.col("place") <= limit)
    for i in (1, 2, 3):
        spelled = words.select("lang", F.col("code").alias(f"w{i}"), F.col("word").alias(f"word{i}"))
        best = best.join(spelled, ["lang", f"w{i}"], "left")
    best = best.withColumn("phrase", F.concat_ws(" ", "word1", "word2", "word3"))
    final = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(final).cast("long")).where(F.col("rank") <= limit)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
