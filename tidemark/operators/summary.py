"""Currency summaries and the trailing-window trade history.

A summary row per quote currency holds ``volume`` (sum of ``last_size``
in base units, 0 when all are null), ``trades`` (rows), ``unique_product_id``
(exact distinct product count), and the first and last trade time.

The per-cycle summaries of the streaming job are computed without a range
join and without materialising history once per cycle row by row:

1. each enriched trade gets ``last_cycle``, the last cycle whose clock
   still retains it (one broadcast lookup, see ``clock.with_last_cycle``);
2. trades are pre-aggregated by ``(currency, product, cycle, last_cycle)``
   -- partial sums, counts, min and max -- which collapses a hot product's
   many trades into a few rows before any shuffle;
3. cycles are dealt into parts of ``PART`` cycles.  A pre-aggregate is sent to
   the first and the last part it is retained in; those between, where it
   counts in every cycle, get one sum per product;
4. within a part, the cycles a row counts in are cut into blocks of 1, 2, 4, ...
   cycles, at most two of each size, and summed up per block; a summary adds up
   the blocks that hold its cycle, one size after another.
"""

from __future__ import annotations

from datetime import timedelta
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import clock as clk

DEFAULT_WINDOW = timedelta(minutes=60)
SUMMARY = ["quote_currency", "volume", "trades", "unique_product_id", "first_trade_at", "last_trade_at"]
CYCLE_SUMMARY = ["cycle_id"] + SUMMARY
#: Consecutive cycles whose summaries of one currency are made in one task; a power of two.
PART = 256


def summarize(df: DataFrame, keys: list[str], null_products_count: bool = False) -> DataFrame:
    """Summary columns per ``keys`` over enriched trade rows."""
    distinct = F.count_distinct(F.struct("product_id")) if null_products_count else F.count_distinct("product_id")
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum("last_size"), F.lit(0.0)).alias("volume"),
        F.count("product_id").alias("trades"),
        distinct.alias("unique_product_id"),
        F.min("time").alias("first_trade_at"),
        F.max("time").alias("last_trade_at"),
    )


def currency_summary(enriched: DataFrame) -> DataFrame:
    """Summary per quote currency over all given trades; a null currency is its own group."""
    return summarize(enriched, ["quote_currency"], null_products_count=True).select(*SUMMARY)


def window_summary_at(enriched: DataFrame, now, window: timedelta = timedelta(days=7)) -> DataFrame:
    """Summary per currency of trades with ``time > now - window`` (no upper bound)."""
    recent = enriched.where(F.col("time") > F.lit(now) - F.lit(window))
    return summarize(recent, ["quote_currency"], null_products_count=True).select(*SUMMARY)


def touched_currencies(enriched: DataFrame) -> DataFrame:
    """Per cycle, the non-null currencies among its enriched trades, whatever their time."""
    return (
        enriched.where(F.col("quote_currency").isNotNull())
        .groupBy("cycle_id", "quote_currency")
        .agg(F.count(F.lit(1)).alias("trades"))
    )


def retention_preaggregate(rows: DataFrame, clock: DataFrame, window: timedelta = DEFAULT_WINDOW,
                           keys: tuple[str, ...] = ("product_id", "cycle_id"), bounds=None) -> DataFrame:
    """Trades grouped by ``keys`` and ``last_cycle`` with partial sums, counts and time bounds.

    Rows with a null time keep a null ``last_cycle``: they are never
    retained but still mark their currency as touched in their cycle.
    """
    bounds = bounds or clk.clock_bounds(clock)
    with_last = clk.with_last_cycle(rows, clock, window, bounds=bounds)
    return with_last.groupBy(*keys, "last_cycle").agg(
        F.sum("last_size").alias("_vol"),
        F.count(F.lit(1)).alias("_n"),
        F.min("time").alias("_mn"),
        F.max("time").alias("_mx"),
    )


def touched_from_preaggregate(pre: DataFrame) -> DataFrame:
    """Distinct ``(cycle_id, quote_currency)`` of pre-aggregated enriched trades."""
    return pre.where(F.col("quote_currency").isNotNull()).select("cycle_id", "quote_currency").distinct()


def _expand(pre: DataFrame, first_cycle: int) -> DataFrame:
    """One row per (retaining cycle, pre-aggregate), starting no earlier than ``first_cycle``."""
    start = F.greatest(F.col("cycle_id"), F.lit(first_cycle))
    kept = pre.where(F.col("last_cycle").isNotNull() & (F.col("last_cycle") >= start))
    return kept.withColumn("_at", F.explode(F.sequence(start, F.col("last_cycle"))))


def cycle_blocks(first: Column, last: Column, levels: int) -> Column:
    """The cycles ``first .. last`` as an array of blocks ``(level, block)``, which hold the cycles with ``cycle >> level = block``."""

    def ends(level: Column) -> Column:
        size = F.pow(F.lit(2), level).cast("bigint")
        begin = F.floor((first + size - 1) / size)
        end = F.floor((last + 1) / size)
        left = F.when((begin < end) & (begin % 2 == 1), F.struct(level.alias("level"), begin.cast("bigint").alias("block")))
        right = F.when((begin < end) & (end % 2 == 1), F.struct(level.alias("level"), (end - 1).cast("bigint").alias("block")))
        return F.array(left, right)

    return F.filter(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), ends)), lambda block: block.isNotNull())


def _sums() -> list[Column]:
    return [F.sum("_vol").alias("_vol"), F.sum("_n").alias("_n"), F.min("_mn").alias("_mn"), F.max("_mx").alias("_mx")]


def blocks_holding(cycle: Column, levels: int) -> Column:
    """The block of each level that holds ``cycle``, as an array of ``(level, block)``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(levels)), lambda k: F.struct(k.alias("level"), F.floor(cycle / F.pow(F.lit(2), k)).cast("bigint").alias("block"))
    )


def _retained_throughout(kept: DataFrame, parts: DataFrame, levels: int) -> DataFrame:
    """Per currency, product and part in ``parts``: sums of the trades retained in the part's every cycle and in both neighbours.

    Parts are counted like cycles, in blocks of 1, 2, 4, ... parts.
    """
    first, last = F.floor(F.col("_first") / PART) + 1, F.floor(F.col("_last") / PART) - 1
    spans = kept.select("*", first.alias("_from"), last.alias("_to")).where("_from <= _to")
    spans = spans.groupBy("quote_currency", "product_id", "_from", "_to").agg(*_sums())
    blocks = spans.withColumn("_b", F.explode(cycle_blocks(F.col("_from"), F.col("_to"), levels)))
    blocks = blocks.groupBy("quote_currency", "product_id", "_b").agg(*_sums())
    wanted = parts.withColumn("_b", F.explode(blocks_holding(F.col("_part"), levels)))
    return wanted.join(blocks, ["quote_currency", "_b"]).groupBy("quote_currency", "_part", "product_id").agg(*_sums())


def summaries_from_preaggregate(pre: DataFrame, emit: DataFrame, first_cycle: int, last_cycle: int, approx_rsd: float | None = None) -> DataFrame:
    """Summary of retained history per ``(cycle, currency)`` listed in ``emit``.

    ``pre`` comes from ``retention_preaggregate`` with ``quote_currency``
    attached.  With ``approx_rsd`` the distinct product count is an estimate of
    at least 1 from one sketch per block of cycles.
    """
    start = F.greatest(F.col("cycle_id"), F.lit(first_cycle)) - first_cycle
    measures = ["_vol", "_n", "_mn", "_mx"]
    kept = pre.where(F.col("quote_currency").isNotNull() & (F.col("last_cycle") - first_cycle >= start))
    kept = kept.select("quote_currency", "product_id", start.alias("_first"), (F.col("last_cycle") - first_cycle).alias("_last"), *measures)
    at = F.col("cycle_id") - first_cycle
    wanted = emit.select("quote_currency", F.floor(at / PART).alias("_part"), (at % PART).alias("_from"), (at % PART).alias("_to"), "cycle_id")

    # The first and the last part that a trade is retained in, with its cycles there.
    first, last = F.floor(F.col("_first") / PART), F.floor(F.col("_last") / PART)
    begin, end = F.col("_first") % PART, F.col("_last") % PART

    def piece(part: Column, a: Column, b: Column) -> Column:
        return F.struct(part.alias("_part"), a.cast("bigint").alias("_from"), b.cast("bigint").alias("_to"))

    ends = F.when(first == last, F.array(piece(first, begin, end))).otherwise(
        F.array(piece(first, begin, F.lit(PART - 1)), piece(last, F.lit(0), end))
    )
    rows = kept.select("quote_currency", "product_id", *measures, F.inline(ends))
    parts = (last_cycle - first_cycle) // PART
    if parts > 1:
        whole = _retained_throughout(kept, wanted.select("quote_currency", "_part").distinct(), parts.bit_length())
        rows = rows.unionByName(whole.withColumns({"_from": F.lit(0).cast("bigint"), "_to": F.lit(PART - 1).cast("bigint")}))

    # Trades and wanted cycles of a part come together before they are cut into blocks, so no block is shuffled.
    keys = ["quote_currency", "_part", "_b"]
    levels = PART.bit_length() - 1
    blocks = F.when(F.col("cycle_id").isNull(), cycle_blocks(F.col("_from"), F.col("_to"), levels)).otherwise(blocks_holding(F.col("_from"), levels))
    rows = rows.unionByName(wanted, allowMissingColumns=True).repartition("quote_currency", "_part").withColumn("_b", F.explode(blocks))
    if approx_rsd is None:
        sums = rows.groupBy(*keys, "cycle_id", "product_id").agg(*_sums())
        distinct = F.count_distinct("product_id")
    else:
        precision = min(21, max(4, ceil(2 * log2(1.04 / approx_rsd))))
        sums = rows.groupBy(*keys, "cycle_id").agg(*_sums(), F.hll_sketch_agg("product_id", precision).alias("_products"))
        distinct = F.greatest(F.hll_sketch_estimate(F.hll_union_agg("_products")), F.lit(1)).cast("bigint")
    held = sums.withColumn("_cycles", F.collect_list("cycle_id").over(Window.partitionBy(*keys))).where("cycle_id IS NULL")
    out = held.withColumn("cycle_id", F.explode("_cycles")).groupBy("quote_currency", "_part", "cycle_id").agg(
        F.coalesce(F.sum("_vol"), F.lit(0.0)).alias("volume"),
        F.sum("_n").cast("bigint").alias("trades"),
        distinct.alias("unique_product_id"),
        F.min("_mn").alias("first_trade_at"),
        F.max("_mx").alias("last_trade_at"),
    )
    return out.select(*CYCLE_SUMMARY)


def summaries_by_cycle(
    enriched: DataFrame,
    clock: DataFrame,
    emit: DataFrame,
    window: timedelta = DEFAULT_WINDOW,
    bounds=None,
    approx_rsd: float | None = None,
) -> DataFrame:
    """Summary of retained history per ``(cycle, currency)`` listed in ``emit``.

    ``enriched`` holds trade rows (``cycle_id, product_id, time, last_size,
    quote_currency``) of the evaluated cycles and of any earlier cycles
    still in the window; ``clock`` holds ``cycle_id, now`` of the evaluated
    cycles; ``emit`` holds the ``cycle_id, quote_currency`` pairs to report.
    History at cycle ``c`` is every row of a cycle ``<= c`` with
    ``time > now(c) - window``.
    """
    bounds = bounds or clk.clock_bounds(clock)
    rows = enriched.where(F.col("quote_currency").isNotNull()).select(
        "cycle_id", "product_id", "time", "last_size", "quote_currency"
    )
    if bounds[0] is None:
        return summaries_from_preaggregate(
            retention_preaggregate(rows.where(F.lit(False)), clock, window,
                                   ("quote_currency", "product_id", "cycle_id"), bounds=(0, 0, None, None, 0)),
            emit, 0, 0, approx_rsd)
    pre = retention_preaggregate(rows, clock, window, ("quote_currency", "product_id", "cycle_id"), bounds)
    return summaries_from_preaggregate(pre, emit, bounds[0], bounds[1], approx_rsd)


def retained_history(enriched: DataFrame, now, window: timedelta = DEFAULT_WINDOW) -> DataFrame:
    """Rows with ``time > now - window``: strict, no upper bound, null times drop."""
    return enriched.where(F.col("time") > F.lit(now) - F.lit(window))


def history_expiry_schedule(enriched: DataFrame, clock: DataFrame, window: timedelta = DEFAULT_WINDOW,
                            bounds=None) -> DataFrame:
    """Per cycle: retained row count and the next expiry ``min(time) + window``."""
    bounds = bounds or clk.clock_bounds(clock)
    rows = enriched.select("cycle_id", "time")
    with_last = clk.with_last_cycle(rows, clock, window, bounds=bounds)
    pre = with_last.groupBy("cycle_id", "last_cycle").agg(
        F.count(F.lit(1)).alias("_n"), F.min("time").alias("_mn")
    )
    expanded = _expand(pre, bounds[0] if bounds[0] is not None else 0)
    per = expanded.groupBy(F.col("_at").alias("cycle_id")).agg(
        F.sum("_n").alias("retained_rows"), F.min("_mn").alias("_mn")
    )
    out = clock.select("cycle_id").join(per, "cycle_id", "left")
    return out.select(
        "cycle_id",
        F.coalesce(F.col("retained_rows"), F.lit(0)).cast("bigint").alias("retained_rows"),
        (F.col("_mn") + F.lit(window)).alias("next_expiry"),
    )


def late_trades(enriched: DataFrame, clock: DataFrame, window: timedelta = DEFAULT_WINDOW, bounds=None) -> DataFrame:
    """Enriched trades already outside the window when their cycle ran (never counted)."""
    with_last = clk.with_last_cycle(enriched, clock, window, bounds=bounds)
    late = F.col("time").isNotNull() & (F.col("last_cycle").isNull() | (F.col("last_cycle") < F.col("cycle_id")))
    return with_last.where(late).drop("last_cycle")


def upsert_latest(summaries: DataFrame) -> DataFrame:
    """Latest emitted summary per currency, with the cycle it was emitted in.

    Applying a cycle twice changes nothing: the row with the greatest
    cycle wins and equal rows are interchangeable.
    """
    cols = ["volume", "trades", "unique_product_id", "first_trade_at", "last_trade_at"]
    row = F.struct(F.col("cycle_id").alias("last_cycle_id"), *[F.col(c) for c in cols])
    agg = summaries.groupBy("quote_currency").agg(F.max_by(row, F.col("cycle_id")).alias("_r"))
    return agg.select("quote_currency", "_r.*")


def merge_upserts(current: DataFrame, cycle_rows: DataFrame) -> DataFrame:
    """Merge one cycle's emitted rows into the current table keyed by currency."""
    as_rows = current.withColumnRenamed("last_cycle_id", "cycle_id")
    return upsert_latest(as_rows.unionByName(cycle_rows.select(*CYCLE_SUMMARY)))


# ISO-8601 with six fractional digits and an explicit UTC offset.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def ndjson_lines(summaries: DataFrame) -> DataFrame:
    """Each summary row as one JSON object with null members kept."""
    obj = F.to_json(
        F.struct(*[F.col(c) for c in SUMMARY]),
        {"ignoreNullFields": "false", "timestampFormat": JSON_TIME_FORMAT},
    )
    return summaries.select("cycle_id", "quote_currency", obj.alias("line"))


def write_ndjson_by_cycle(lines: DataFrame, path: str) -> None:
    """Write the lines as text, one folder per cycle (``cycle_id=N``).

    Cycles that ``lines`` doesn't hold stay as they are, and writing a cycle
    again replaces its folder.
    """
    (
        lines.select("cycle_id", "line")
        .repartition("cycle_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("cycle_id")
        .text(path)
    )


def read_ndjson_by_cycle(spark: SparkSession, path: str) -> DataFrame:
    """The lines written by ``write_ndjson_by_cycle``, with the cycle and currency of each."""
    lines = spark.read.schema("value string, cycle_id long").text(path)
    return lines.select("cycle_id", F.get_json_object("value", "$.quote_currency").alias("quote_currency"), F.col("value").alias("line"))
