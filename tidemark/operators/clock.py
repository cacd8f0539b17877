"""The clock of each poll cycle, and the lookup from a trade's expiry to cycles.

A cycle is a non-empty poll; its clock ``now`` is the greatest
``polled_at`` of cycles up to it, so the clock never goes backwards.  The
cycle table has one row per poll, a size set by how long the log runs and
not by how much it holds, which is why the windows below may run without
a partition key and the lookup table may be broadcast.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on bins in the expiry lookup; the bin width grows with the
# clock's span so the broadcast table never exceeds this many rows plus
# one row per cycle.
MAX_BINS = 200_000
MIN_BIN_MICROS = 60_000_000
# Clock tables larger than this are joined without a broadcast hint.
MAX_BROADCAST_CYCLES = 2_000_000


def cycle_clock(log: DataFrame, poll_cycles: DataFrame) -> DataFrame:
    """One row per cycle present in the log: its poll time, clamped clock, size and live flag."""
    counts = log.groupBy("cycle_id").agg(F.count(F.lit(1)).alias("messages"))
    joined = counts.join(poll_cycles, "cycle_id", "left")
    w = Window.orderBy("cycle_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "cycle_id", "polled_at", F.max("polled_at").over(w).alias("now"), "messages", "live"
    )


def clamp_clock(clock: DataFrame, floor=None) -> DataFrame:
    """Running maximum of ``now`` by cycle, optionally never below ``floor``."""
    w = Window.orderBy("cycle_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    now = F.max("now").over(w)
    if floor is not None:
        now = F.greatest(now, F.lit(floor))
    return clock.withColumn("now", now)


def clock_bounds(clock: DataFrame):
    """(first cycle, last cycle, min now, max now, cycles) of a clock table, as one small row."""
    return clock.agg(
        F.min("cycle_id"), F.max("cycle_id"), F.min("now"), F.max("now"), F.count(F.lit(1))
    ).first()


def _micros(c):
    return F.unix_micros(c)


def expiry_lookup(clock: DataFrame, bounds=None) -> tuple[DataFrame, int, int]:
    """Binned interval table mapping an instant ``e`` to ``max{cycle : now(cycle) < e}``.

    Cycle ``i`` owns the half-open interval ``(now_i, now_next]``; the last
    cycle owns everything above its clock (callers clamp ``e``).  Each
    interval is cut into fixed-width bins so the lookup is an equi-join on
    the bin plus a range check, with a handful of candidates per bin.
    Returns the table (``bin, lo, hi, cycle``), the bin width in
    microseconds, and the clamp ceiling in microseconds.
    """
    b = bounds or clock_bounds(clock)
    first_c, last_c, min_now, max_now, n = b
    span = 0 if min_now is None else int((max_now - min_now) / timedelta(microseconds=1))
    width = max(MIN_BIN_MICROS, span // MAX_BINS + 1)
    ceiling = 0 if max_now is None else _to_micros(max_now) + 1
    w = Window.orderBy("cycle_id")
    iv = clock.select(
        "cycle_id",
        _micros(F.col("now")).alias("lo"),
        F.coalesce(_micros(F.lead("now").over(w)), F.lit(ceiling)).alias("hi"),
    ).where(F.col("hi") > F.col("lo"))
    binned = iv.select(
        F.explode(
            F.sequence(F.floor((F.col("lo") + 1) / width), F.floor(F.col("hi") / width))
        ).alias("bin"),
        "lo", "hi", F.col("cycle_id").alias("last_cycle"),
    )
    if n is not None and n <= MAX_BROADCAST_CYCLES:
        binned = F.broadcast(binned)
    return binned, width, ceiling


def _to_micros(ts) -> int:
    from datetime import datetime, timezone

    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int((ts - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1))


def with_last_cycle(rows: DataFrame, clock: DataFrame, window: timedelta, ts_col: str = "time",
                    out_col: str = "last_cycle", bounds=None) -> DataFrame:
    """Add the last clock cycle at which ``ts_col`` is still inside the trailing window.

    A row is retained at cycle ``c`` while ``ts > now(c) - window``, that is
    while ``now(c) < ts + window``.  With a non-decreasing clock that holds
    for every cycle up to ``last_cycle``.  Null when no cycle of ``clock``
    retains it (or ``ts`` is null).  Map-side: one broadcast hash join.
    """
    lookup, width, ceiling = expiry_lookup(clock, bounds)
    win = int(window / timedelta(microseconds=1))
    e = F.least(_micros(F.col(ts_col)) + F.lit(win), F.lit(ceiling))
    staged = rows.withColumn("_e", e).withColumn("_bin", F.floor(F.col("_e") / width))
    cond = (
        (staged["_bin"] == lookup["bin"])
        & (staged["_e"] > lookup["lo"])
        & (staged["_e"] <= lookup["hi"])
    )
    joined = staged.join(lookup, cond, "left")
    return joined.select(*rows.columns, F.col("last_cycle").alias(out_col))
