"""Logged chats: keep each conversation's longest snapshot and render it for training.

Chat services often log a conversation anew after every turn.  A rolling hash
over the turns tells which logged conversations are the beginning of a longer
one; those are dropped before rendering.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's ``place`` in its conversation (from 1) and a 128-bit hash of all turns up to it.

    The hash combines position-bound turn hashes, so it rolls along a window.
    Turns come in order of ``turn`` (null first), then role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    until = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = [F.col("place"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    return (
        turns.withColumn("place", F.row_number().over(order))
        .withColumn("prefix", F.struct(F.bit_xor(F.xxhash64(*said)).over(until).alias("a"), F.bit_xor(F.xxhash64(F.lit("b"), *said)).over(until).alias("b")))
    )


def longest_snapshots(conversations: DataFrame) -> DataFrame:
    """The turns of the conversations that no longer one begins with, each conversation kept once.

    Takes and returns rows with ``conv_id``, ``turn``, ``role`` and ``text``,
    and adds ``place``.  Of equal conversations the smallest ``conv_id`` stays.
    Repeated rows of a turn count once; rows with a null ``conv_id`` belong to
    no conversation and are dropped.
    """
    turns = with_prefix_hashes(conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").distinct())
    whole = turns.groupBy("conv_id").agg(F.max("place").alias("turns"), F.max_by("prefix", "place").alias("prefix"))
    distinct = whole.groupBy("turns", "prefix").agg(F.min("conv_id").alias("conv_id"))
    beginnings = (
        turns.join(whole.select("conv_id", "turns"), "conv_id").where("place < turns").select(F.col("place").alias("turns"), "prefix").distinct()
    )
    kept = distinct.join(beginnings, ["turns", "prefix"], "left_anti").select("conv_id")
    return turns.join(kept, "conv_id", "left_semi").drop("prefix")


def render(turns: DataFrame, turns_per_part: int | None = None) -> DataFrame:
    """One training text per conversation: ``<|role|>``, the turn's text and ``<|end|>``, each on its own line.

    Markers written in a turn's text lose their bars, so that no text can pose
    as another role.  A null role is rendered as ``unknown``, a null text as empty.
    Returns ``conv_id``, ``part``, ``turns`` and ``rendered``.  With
    ``turns_per_part``, longer conversations go on in further parts; without it
    each is one text of part 0.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|([^|<>]*)\|>", "<$1>")
    line = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), text, F.lit("\n<|end|>\n"))
    part = F.floor((F.col("place") - 1) / turns_per_part).cast("int") if turns_per_part else F.lit(0)
    said = F.array_sort(F.collect_list(F.struct("place", line.alias("line"))))
    return (
        turns.groupBy("conv_id", part.alias("part"))
        .agg(F.count("*").alias("turns"), said.alias("said"))
        .select("conv_id", "part", "turns", F.array_join("said.line", "").alias("rendered"))
    )


def training_chats(conversations: DataFrame, turns_per_part: int | None = None) -> DataFrame:
    """The longest snapshot of every logged conversation, rendered."""
    return render(longest_snapshots(conversations), turns_per_part)
