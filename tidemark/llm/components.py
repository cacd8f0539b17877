"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, from links ``(node, to)`` between comparable ids.

    Each step ties a node's larger neighbours to its smallest one, then its
    smaller neighbours likewise, until every node hangs on the smallest of its
    component.  Steps grow with the logarithm of the longest path.  Minima are
    combined before the shuffle and joins may split a node with many links, so
    no node's neighbours gather in one task.  Every step is cut off into the
    shared checkpoint folder.

    Returns ``(node, component)``; the smallest nodes themselves aren't listed.
    Links from a node to itself and repeated links change nothing.
    """
    checkpoint_dir(links.sparkSession)
    low, high = F.least("node", "to"), F.greatest("node", "to")
    down = links.where(F.col("node") != F.col("to")).select(high.alias("node"), low.alias("to")).distinct().checkpoint()
    before = _state(down)
    while before[0]:
        both = down.unionByName(down.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        larger = down.select(F.col("to").alias("node"), F.col("node").alias("larger")).join(smallest, "node")
        down = larger.select(F.col("larger").alias("node"), F.col("least").alias("to")).distinct()
        smallest = down.groupBy("node").agg(F.min("to").alias("least"))
        tied = down.join(smallest, "node")
        down = (
            tied.where(F.col("to") != F.col("least"))
            .select(F.col("to").alias("node"), F.col("least").alias("to"))
            .unionByName(smallest.select("node", F.col("least").alias("to")))
            .distinct()
            .checkpoint()
        )
        after = _state(down)
        if after == before:
            break
        before = after
    return down.select("node", F.col("to").alias("component"))
