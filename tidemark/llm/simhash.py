"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint is cut into blocks.  With ``distance + 3`` blocks, two
fingerprints that differ in at most ``distance`` bits share at least three
whole blocks, so every such pair meets under one of the block triples; the
triples are long enough for chance meetings to stay rare.  Meeting fingerprints
are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.common import whole_text
from tidemark.llm.components import components
from tidemark.session import checkpoint_dir

SEED = 42
SHARED_BLOCKS = 3
ALL_BITS = (1 << 64) - 1
#: Fingerprints of one block triple that are compared in one go; larger groups are split.
GROUP = 4096
HASHES_AT_ONCE = 200_000


def fingerprint(text: str, shingle: int) -> int:
    """The signed 64-bit fingerprint of a text; zero if it has no word."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    set_bits, count = np.zeros(64, dtype=np.int64), max(1, len(words) - shingle + 1)
    for first in range(0, count, HASHES_AT_ONCE):
        last = min(count, first + HASHES_AT_ONCE)
        spans = zip(starts[first:last], ends[min(shingle, len(words)) - 1 + first :])
        hashes = np.array([xxh64_intdigest(joined[a : b - 1], SEED) for a, b in spans], dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """Add the SimHash of each whole text's word shingles (A-Z in lower case, repeats counted) as a signed long.

    Null texts and texts without a word get zero.  An existing column ``to`` is replaced.
    """

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t or "", shingle) for t in texts], dtype="int64")

    return docs.withColumn(to, of(whole_text(text)))


def block_triples(bits: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint once per triple of its blocks: ``(triple, blocks, fingerprint)``."""
    count = distance + SHARED_BLOCKS
    edges = [round(i * 64 / count) for i in range(count + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, SHARED_BLOCKS)):
        mask = sum(chosen)
        mask -= (mask >> 63) << 64  # as a signed long
        keys.append(F.struct(F.lit(i).alias("triple"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("blocks")))
    return bits.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("key.triple", "key.blocks", "fingerprint")


def near_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links between unsigned values that connect all values within ``distance`` bits of one another, directly or through others.

    Each value looks only among those not reached yet, so that a group of many
    close values takes few comparisons and one link each.
    """
    left, links = np.sort(values), []
    while len(left):
        root, left = int(left[0]), left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count(left ^ np.uint64(reached.pop())) <= distance
            if near.any():
                found = left[near].tolist()
                links += [(x, root) for x in found]
                reached += found
                left = left[~near]
    return links


def link_fingerprints(bits: DataFrame, distance: int) -> DataFrame:
    """Links ``(node, to)`` that connect distinct fingerprints exactly as all pairs within ``distance`` bits would.

    Groups of over ``GROUP`` fingerprints under one block triple are dealt over
    parts, and each pair of parts is compared in a task of its own.
    """
    keys = ["triple", "blocks"]
    # Fingerprints are few bytes, which Spark would gather in a few tasks before each becomes many rows there.
    spread = bits.repartition(int(bits.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    met = block_triples(spread, distance)
    sizes = met.groupBy(*keys).agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / GROUP).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.expr("transform(sequence(0, if(parts > 1, parts - 1, 0)), other -> struct(least(own, other) AS a, greatest(own, other) AS b))")
    groups = (
        # Fingerprints are few bytes next to their triples, which Spark would take for small enough to broadcast.
        met.join(sizes.withColumn("parts", parts).hint("merge"), keys)
        .withColumn("own", own)
        .select(*keys, "fingerprint", F.explode(pairs).alias("pair"))
        .repartition(*keys, "pair")
        .sortWithinPartitions(*keys, "pair")
        .select("triple", "blocks", "pair.a", "pair.b", "fingerprint")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch.to_numpy(dtype=np.int64)
            rows = rows if rest is None else np.concatenate([rest, rows])
            borders = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1)) + 1
            last = borders[-1] if len(borders) else 0
            yield linked(rows[:last], borders[:-1])
            rest = rows[last:]
        if rest is not None:
            yield linked(rest, [])

    def linked(rows: np.ndarray, borders) -> pd.DataFrame:
        found = set()
        starts = [0, *borders, len(rows)]
        values = rows[:, 4].tolist() if len(rows) else []
        for a, b in zip(starts, starts[1:]):
            if b - a == 2:
                x, y = values[a:b]
                if ((x ^ y) & ALL_BITS).bit_count() <= distance:
                    found.add((max(x, y), min(x, y)))
            elif b - a > 2:
                found.update(near_links(rows[a:b, 4].view("u8"), distance))
        links = np.array(list(found), dtype=object).reshape(-1, 2) & ALL_BITS
        return pd.DataFrame(links.astype("u8").view("i8"), columns=["node", "to"])

    return groups.mapInPandas(link, "node long, to long")


def near_duplicates(docs: DataFrame, shingle: int, distance: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to.

    Documents link if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest key reachable over such links, the own one
    included.  Equal fingerprints are compared once, whatever their number.
    Returns one row per row of ``docs``: the key, ``fingerprint`` (signed long)
    and ``component_id``.  Null texts count as empty.
    """
    checkpoint_dir(docs.sparkSession)
    own = fingerprints(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), shingle).select("key", "fingerprint").checkpoint()
    distinct = own.groupBy("fingerprint").agg(F.min("key").alias("first"))
    reached = components(link_fingerprints(distinct.select("fingerprint"), distance))
    grouped = distinct.join(reached, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    # These tables grow with the documents; joined by sorting, they stay off Spark's driver, which would build them to broadcast.
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_fingerprint = grouped.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return own.join(of_fingerprint.hint("merge"), "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")
