"""Composite market jobs over the stored log, as DataFrame plans.

Each function takes the topic log (and the poll cycles where a clock or
the live flag is needed) and returns a lazy DataFrame; nothing is
collected except the one-row bounds of the cycle clock.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import clock as clk
from tidemark.operators import decode, enrich, status, summary
from tidemark.session import checkpoint_dir

STATUS_COLUMNS = ["id", "cycle_id", "offset", "quote_currency", "max_slippage_percentage"]
TRADE_COLUMNS = ["cycle_id", "partition", "offset", "product_id", "time", "price", "last_size"]


def trades(log: DataFrame) -> DataFrame:
    return decode.decode_prices(log).select(*TRADE_COLUMNS)


def status_rows(log: DataFrame) -> DataFrame:
    return decode.decode_statuses(log).select(*STATUS_COLUMNS)


def enriched_as_of_cycle(log: DataFrame, min_slippage: float = status.DEFAULT_MIN_SLIPPAGE) -> DataFrame:
    return enrich.enrich_as_of_cycle(trades(log), status_rows(log), min_slippage)


def clock_now(log: DataFrame, cycles: DataFrame) -> DataFrame:
    return clk.cycle_clock(log, cycles).select("cycle_id", "now", "live")


def enriched_preaggregate(log: DataFrame, clock: DataFrame, window: timedelta, bounds,
                          min_slippage: float = status.DEFAULT_MIN_SLIPPAGE) -> DataFrame:
    """Trades pre-aggregated by (product, cycle, last retaining cycle), kept by as-of status.

    The as-of join runs on the pre-aggregated keys, so its input is
    bounded by products x cycles x distinct expiry cycles, not by trades.
    """
    pre = summary.retention_preaggregate(trades(log), clock, window, ("product_id", "cycle_id"), bounds)
    asof = enrich.status_as_of(pre, status_rows(log)).where(enrich.passes(min_slippage))
    return pre.join(asof.select("product_id", "cycle_id", "quote_currency"), ["product_id", "cycle_id"], "inner")


def summary_backfill(log: DataFrame, cycles: DataFrame, window: timedelta = summary.DEFAULT_WINDOW,
                     min_slippage: float = status.DEFAULT_MIN_SLIPPAGE, approx_rsd: float | None = None) -> DataFrame:
    """Every summary row the streaming summary job emits, in one batch."""
    clock = clock_now(log, cycles)
    bounds = clk.clock_bounds(clock)
    # Written once, as the summaries and the currencies to report both come from it.
    checkpoint_dir(log.sparkSession)
    pre = enriched_preaggregate(log, clock, window, bounds, min_slippage).checkpoint()
    live = clock.where(F.col("live")).select("cycle_id")
    emit = summary.touched_from_preaggregate(pre).join(live, "cycle_id", "left_semi")
    return summary.summaries_from_preaggregate(pre, emit, bounds[0] or 0, bounds[1] or 0, approx_rsd)


def cycles_by_time(log: DataFrame, cycle: timedelta) -> DataFrame:
    """Number the cycles of a log that has none: spans of ``cycle`` in which messages were received, from the epoch."""
    width = int(cycle / timedelta(microseconds=1))
    return log.withColumn("cycle_id", F.floor(F.unix_micros("timestamp") / width).cast("bigint"))


def summaries_by_time(log: DataFrame, cycle: timedelta, window: timedelta = summary.DEFAULT_WINDOW) -> DataFrame:
    """``summary_backfill`` of a log numbered by ``cycles_by_time``: every cycle is live and clocked at its span's end."""
    width = int(cycle / timedelta(microseconds=1))
    ends = log.select("cycle_id").distinct().select(
        "cycle_id", F.timestamp_micros((F.col("cycle_id") + 1) * width).alias("polled_at"), F.lit(True).alias("live")
    )
    rows = summary_backfill(log, ends, window)
    return rows.select(F.timestamp_micros((F.col("cycle_id") + 1) * width).alias("now"), *summary.SUMMARY)


def _cycle_or_last(clock: DataFrame, cycle_id):
    if cycle_id is not None:
        return int(cycle_id)
    return clock.agg(F.max("cycle_id")).first()[0]


def _now_at(clock: DataFrame, c: int):
    return clock.where(F.col("cycle_id") == c).select("now").first()[0]


def summary_at_cycle(log: DataFrame, cycles: DataFrame, cycle_id=None,
                     window: timedelta = summary.DEFAULT_WINDOW) -> DataFrame:
    """The summary emitted at one cycle (the live flag not applied)."""
    clock = clock_now(log, cycles)
    c = _cycle_or_last(clock, cycle_id)
    one = clock.where(F.col("cycle_id") == c)
    enriched = enriched_as_of_cycle(log.where(F.col("cycle_id") <= c))
    emit = enriched.where(F.col("cycle_id") == c).select("cycle_id", "quote_currency").distinct()
    out = summary.summaries_by_cycle(enriched, one, emit, window)
    return out.drop("cycle_id")


def retained_history_at_cycle(log: DataFrame, cycles: DataFrame, cycle_id=None,
                              window: timedelta = summary.DEFAULT_WINDOW) -> DataFrame:
    clock = clock_now(log, cycles)
    c = _cycle_or_last(clock, cycle_id)
    now = _now_at(clock, c)
    enriched = enriched_as_of_cycle(log.where(F.col("cycle_id") <= c))
    return summary.retained_history(enriched, now, window).select(*enrich.ENRICHED)


def history_expiry_schedule(log: DataFrame, cycles: DataFrame, window: timedelta = summary.DEFAULT_WINDOW) -> DataFrame:
    clock = clock_now(log, cycles)
    return summary.history_expiry_schedule(enriched_as_of_cycle(log), clock, window)


def late_trades_audit(log: DataFrame, cycles: DataFrame, window: timedelta = summary.DEFAULT_WINDOW) -> DataFrame:
    """Too-late enriched trades and whether their currency's summary was still emitted.

    A summary is emitted for a late trade's ``(cycle, currency)`` when the
    cycle is live and the currency has retained rows at that cycle, so the
    summary is computed for those pairs only, from the same enriched trades
    (one decode of the log; identical exchanges are reused).
    """
    clock = clock_now(log, cycles)
    bounds = clk.clock_bounds(clock)
    enriched = enriched_as_of_cycle(log)
    late = summary.late_trades(enriched, clock, window, bounds)
    live = clock.where(F.col("live")).select("cycle_id")
    emit = (
        late.where(F.col("quote_currency").isNotNull()).select("cycle_id", "quote_currency").distinct()
        .join(live, "cycle_id", "left_semi")
    )
    emitted = summary.summaries_by_cycle(enriched, clock.select("cycle_id", "now"), emit, window, bounds).select(
        "cycle_id", "quote_currency", F.lit(True).alias("emitted")
    )
    out = late.join(emitted, ["cycle_id", "quote_currency"], "left")
    return out.select(
        "cycle_id", "partition", "offset", "product_id", "time", "quote_currency",
        F.coalesce(F.col("emitted"), F.lit(False)).alias("emitted"),
    )


def stale_currency_summaries(log: DataFrame, cycles: DataFrame, window: timedelta = summary.DEFAULT_WINDOW) -> DataFrame:
    """Currencies whose last emitted trade count differs from their retained rows at the end."""
    last = summary.upsert_latest(summary_backfill(log, cycles, window))
    retained = retained_history_at_cycle(log, cycles, None, window)
    counts = retained.where(F.col("quote_currency").isNotNull()).groupBy("quote_currency").agg(
        F.count(F.lit(1)).alias("retained_trades")
    )
    j = last.join(counts, "quote_currency", "left")
    out = j.select(
        "quote_currency", "last_cycle_id", F.col("trades").alias("emitted_trades"),
        F.coalesce(F.col("retained_trades"), F.lit(0)).cast("bigint").alias("retained_trades"),
    )
    return out.where(F.col("emitted_trades") != F.col("retained_trades"))


def enriched_trades_backfill(log: DataFrame, cycles: DataFrame) -> DataFrame:
    """Enriched trades of live cycles only; catch-up cycles still build status."""
    return enrich.only_live(enriched_as_of_cycle(log), cycles).select(*enrich.ENRICHED)


def summary_restart_replay(log: DataFrame, cycles: DataFrame, restart_cycle=None,
                           window: timedelta = summary.DEFAULT_WINDOW) -> DataFrame:
    """Summaries from a restart before ``restart_cycle`` with replayed start-up state.

    Start-up positions status at the earliest offset and prices one window
    before the restart clock ``C`` by message timestamp.  Everything
    replayed forms one catch-up cycle (numbered ``restart_cycle - 1``)
    with clock ``C``; inside it status keeps its original arrival order.
    """
    clock_all = clk.cycle_clock(log, cycles)
    if restart_cycle is None:
        restart_cycle = (
            clock_all.select("cycle_id").orderBy("cycle_id").offset(299).limit(1).first()[0]
        )
    r = int(restart_cycle)
    before = clock_all.where(F.col("cycle_id") < r)
    c_now = before.agg(F.max("polled_at")).first()[0]
    catch_up = r - 1
    old = log.where(F.col("cycle_id") < r)
    replay_status = old.where(F.col("topic") == "status")
    replay_price = old.where((F.col("topic") == "price") & (F.col("timestamp") >= F.lit(c_now) - F.lit(window)))
    replay = replay_status.unionByName(replay_price)
    new = log.where(F.col("cycle_id") >= r)

    def shaped(df, renumber):
        arrival = F.struct(F.col("cycle_id"), F.col("offset"))
        cyc = F.lit(catch_up).cast("bigint") if renumber else F.col("cycle_id")
        return df.select(*[c for c in df.columns if c != "cycle_id"], cyc.alias("cycle_id"), arrival.alias("_arrival"))

    stream = shaped(replay, True).unionByName(shaped(new, False))
    prices = decode.decode_topic_with_reason(stream.drop("_arrival"), "price", decode.schemas.PRICE)
    prices = prices.where(F.col("reason").isNull()).select(*TRADE_COLUMNS)
    st = decode.codec.with_decoded(
        stream.where(F.col("topic") == "status"), decode.schemas.STATUS, binary_col="value",
        keep=["partition", "offset", "cycle_id", "_arrival"],
    )
    st = st.where(F.col("reason").isNull()).select(*STATUS_COLUMNS, F.col("_arrival").alias("arrival"))

    later = clock_all.where(F.col("cycle_id") >= r).select("cycle_id", F.col("polled_at").alias("now"), "live")
    first = log.sparkSession.createDataFrame([(catch_up, c_now, False)], "cycle_id bigint, now timestamp, live boolean")
    clock = clk.clamp_clock(first.unionByName(later))
    bounds = clk.clock_bounds(clock)

    pre = summary.retention_preaggregate(prices, clock, window, ("product_id", "cycle_id"), bounds)
    asof = enrich.status_as_of(pre, st).where(enrich.passes())
    pre = pre.join(asof.select("product_id", "cycle_id", "quote_currency"), ["product_id", "cycle_id"], "inner")
    live = clock.where(F.col("live") & (F.col("cycle_id") >= r)).select("cycle_id")
    emit = summary.touched_from_preaggregate(pre).join(live, "cycle_id", "left_semi")
    return summary.summaries_from_preaggregate(pre, emit, bounds[0], bounds[1])
