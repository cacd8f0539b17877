"""Passages that repeat across documents, found with a sparse suffix array.

Of every document only the suffixes at minimiser positions are kept: where a
run of words has the smallest hash among its neighbours.  The choice depends on
the words alone, so a passage of ``MIN_WORDS`` words keeps the same suffixes in
every document.  Around suffixes that begin with the same words, every run of
``MIN_WORDS`` words is compared by its hash, so each run that an earlier
document holds is found, whatever else the documents share.  The document with
the smallest id keeps the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import whole_text
from tidemark.session import checkpoint_dir

MIN_WORDS = 50
#: Words that kept suffixes must share at once, and starting places among which one suffix is kept.
GRAM, WINDOW = 12, 39
REACH = WINDOW - 1
#: Suffixes with the same first words that are compared in one go; larger groups are dealt over parts.
GROUP = 20_000
#: Factor of the rolling hashes, and its inverse modulo 2**64.
FACTOR = 0x100000001B3
INVERSE = pow(FACTOR, -1, 1 << 64)

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=1)
def _powers() -> np.ndarray:
    """Odd factors for the bytes of a word by their place; longer words use them again from the start."""
    return np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, dtype="u8"), dtype="u8")


def word_hashes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each word and the byte places where words start and end."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    inside = np.concatenate([[False], ~SPACES[data], [False]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
    if not len(starts):
        return np.zeros(0, dtype="u8"), starts, ends
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    values = (data[inside[1:-1]].astype("u8") + np.uint64(1)) * _powers()[place & 4095]
    return mixed(np.add.reduceat(values, firsts)), starts, ends


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def kept_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the kept suffixes among a text's word hashes, and the hash of the words they begin with."""
    if len(words) < MIN_WORDS:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype="u8")
    grams = np.zeros(len(words) - GRAM + 1, dtype="u8")
    for i in range(GRAM):
        grams = grams * np.uint64(FACTOR) + words[i : i + len(grams)]
    grams = mixed(grams)
    lowest = np.lib.stride_tricks.sliding_window_view(grams, WINDOW).argmin(axis=1)
    places = np.unique(lowest + np.arange(len(lowest)))
    own = grams[places]
    if (own[1:] == own[:-1]).any():  # a text that repeats itself keeps one suffix per window, not all of them
        chosen = [0]
        for i in range(1, len(places)):
            following = places[i + 1] if i + 1 < len(places) and own[i + 1] == own[i] else len(grams) + WINDOW
            if own[i] != own[chosen[-1]] or following - places[chosen[-1]] > WINDOW:
                chosen.append(i)
        places, own = places[chosen], own[chosen]
    return places, own


def runs_around(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hashes of the runs of ``MIN_WORDS`` words that hold each place's first words, by their start; zero beyond the text."""
    powers = np.cumprod(np.full(len(words), FACTOR, dtype="u8"))
    sums = np.concatenate([np.zeros(1, dtype="u8"), np.cumsum(words * powers)])
    runs = sums[MIN_WORDS:] - sums[:-MIN_WORDS]
    hashes = np.zeros(len(words) + 2 * REACH, dtype="u8")
    hashes[REACH : REACH + len(runs)] = mixed(runs * np.cumprod(np.full(len(runs), INVERSE, dtype="u8"))) | np.uint64(1)
    return hashes[places[:, None] + np.arange(WINDOW)]


def _rows(matrix: np.ndarray) -> list[bytes]:
    data, width = matrix.tobytes(), matrix.shape[1] * matrix.itemsize
    return [data[i : i + width] for i in range(0, len(data), width)]


def _matched(rows: pd.DataFrame) -> pd.DataFrame:
    """What suffixes, sorted by first words, part and key, share with earlier documents of their part.

    A shared passage has ``run`` 0.  Where a group has several parts, the runs
    of words that no earlier document of the part holds follow with their hash.
    """
    hashes = np.frombuffer(b"".join(rows["runs"]), dtype="u8").reshape(len(rows), WINDOW)
    row, column = np.nonzero(hashes)
    run, keys = hashes[row, column], rows["key"].to_numpy()
    group = rows["gram"].to_numpy().view("u8") + rows["part"].to_numpy().astype("u8") * np.uint64(0x9E3779B97F4A7C15)
    apart = run + group[row]  # keys rise only within a group, so equal runs of two groups must differ
    _, first, again = np.unique(apart, return_index=True, return_inverse=True)
    source, start = row[first[again]], rows["place"].to_numpy()[row] - REACH + column
    shared = keys[source] != keys[row]
    left = np.flatnonzero(~shared & (rows["parts"].to_numpy()[row] > 1))
    shared = np.flatnonzero(shared)
    edges = np.flatnonzero(np.diff(row[shared], prepend=-1, append=-1)) if len(shared) else shared
    begin, finish = shared[edges[:-1]], shared[edges[1:] - 1]
    chosen = np.concatenate([begin, left])
    return pd.DataFrame(
        {
            "key": keys[row[chosen]],
            "version": rows["version"].to_numpy()[row[chosen]],
            "start": start[chosen],
            "end": start[np.concatenate([finish, left])] + MIN_WORDS,
            "source": keys[source[chosen]],
            "run": np.concatenate([np.zeros(len(begin), dtype="i8"), run[left].view("i8")]),
        }
    )


def _compare(suffixes: DataFrame, kind: str) -> DataFrame:
    """Bring suffixes with the same first words and part together, and match them."""

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (rows["gram"].to_numpy() == rows["gram"].iat[-1]) & (rows["part"].to_numpy() == rows["part"].iat[-1])
            rest = rows[last].reset_index(drop=True)
            if not last.all():
                yield _matched(rows[~last].reset_index(drop=True))
        if rest is not None:
            yield _matched(rest)

    return (
        suffixes.repartition("gram", "part")
        .sortWithinPartitions("gram", "part", "key")
        .mapInPandas(match, f"key {kind}, version int, start int, end int, source {kind}, run long")
    )


def _shared_marks(kept: DataFrame) -> DataFrame:
    """The marks whose first words occur again, with the number of parts for their group.

    Large groups are few, so their sizes are sent to all tasks and their marks stay where they are.
    """
    sizes = kept.groupBy("gram").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"), F.count("*").alias("size"))
    large = F.broadcast(sizes.where("parts > 1").select("gram", "parts"))
    small = sizes.where("parts = 1 AND size > 1").select("gram", "parts")
    return kept.join(large, "gram").unionByName(kept.join(large, "gram", "left_anti").join(small, "gram"))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The passages of at least ``MIN_WORDS`` words that a document shares with documents of smaller ids.

    Returns one row per document that has any: the key, ``version`` (a hash of
    its text, which tells rows with the same key apart) and ``passages``, an
    array of ``(start, end, source)`` in word places, in order and without
    overlap; ``source`` is the key of a document that holds its first
    ``MIN_WORDS`` words too.
    Repeats within one document don't count.  Rows with a null key or text,
    and texts that are too short, have no passages.
    """
    checkpoint_dir(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("key"), whole_text(text).alias("text"), F.hash(text).alias("version")
    )

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [kept_suffixes(word_hashes(t)[0]) for t in batch["text"]]
            counts = [len(places) for places, _ in found]
            if sum(counts):
                yield pd.DataFrame(
                    {
                        "key": batch["key"].repeat(counts).to_numpy(),
                        "version": batch["version"].repeat(counts).to_numpy(),
                        "place": np.concatenate([places for places, _ in found]),
                        "gram": np.concatenate([grams for _, grams in found]).view("i8"),
                    }
                )

    kept = texts.mapInPandas(marks, f"key {kind}, version int, place int, gram long").checkpoint()
    shared = (
        _shared_marks(kept)
        .groupBy("key", "version")
        .agg(F.collect_list(F.struct("place", "gram", "parts")).alias("marks"))
        .select("key", "version", "marks.place", "marks.gram", "marks.parts")
    )

    def with_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                out = []
                for t, k, v, places, grams, parts in batch.iloc[first : first + 500].itertuples(index=False):
                    runs = runs_around(word_hashes(t)[0], np.asarray(places, dtype=np.int64))
                    out.append(pd.DataFrame({"gram": grams, "parts": parts, "key": k, "version": v, "place": places, "runs": _rows(runs)}))
                yield pd.concat(out)

    suffixes = (
        texts.join(shared, ["key", "version"])
        .select("text", "key", "version", "place", "gram", "parts")
        .mapInPandas(with_words, f"gram long, parts int, key {kind}, version int, place int, runs binary")
        .withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    )
    compared = _compare(suffixes, kind).checkpoint()
    # Each run of words left over is in at most one document per part, so bringing equal ones together makes no large group.
    across = compared.where("run <> 0").withColumn("source", F.min("key").over(Window.partitionBy("run"))).where("source < key")
    found = compared.where("run = 0").unionByName(across).drop("run")
    span = f"struct<start: int, end: int, source: {kind}>"
    ordered = found.distinct().groupBy("key", "version").agg(F.array_sort(F.collect_list(F.struct("start", "end", "source"))).alias("spans"))
    joined = F.expr(
        f"""aggregate(spans, cast(array() AS array<{span}>), (done, x) ->
            if(size(done) > 0 AND x.start <= element_at(done, -1).end,
               concat(slice(done, 1, size(done) - 1), array(named_struct('start', element_at(done, -1).start,
                      'end', greatest(element_at(done, -1).end, x.end), 'source', element_at(done, -1).source))),
               concat(done, array(x))))"""
    )
    return ordered.select(F.col("key").alias(key), "version", joined.alias("passages"))


def cut_words(text: str, passages) -> str:
    """The text without the words in the passages and the white space after them."""
    data, (_, starts, _) = text.encode(), word_hashes(text)
    edges = np.append(starts, len(data))
    kept, at = [], 0
    for p in passages:
        kept.append(data[at : edges[p["start"]]])
        at = edges[p["end"]]
    return b"".join([*kept, data[at:]]).decode()


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with each repeated passage left only in the document of the smallest id that holds it.

    All rows and columns stay; texts that consist of repeated passages become empty.
    """
    found = repeated_passages(docs, key, text).select(F.col(key).alias("_key"), F.col("version").alias("_version"), "passages")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, passages: pd.Series) -> pd.Series:
        return pd.Series([t if p is None else cut_words(t, p) for t, p in zip(texts, passages)], dtype=object)

    both = docs.join(found.withColumnRenamed("passages", "_passages"), (F.col(key) == F.col("_key")) & (F.hash(text) == F.col("_version")), "left")
    cleaned = F.when(F.col("_passages").isNull(), F.col(text)).otherwise(cut(whole_text(text), F.col("_passages")))
    return both.withColumn(text, cleaned).select(docs.columns)
