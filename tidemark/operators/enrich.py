"""Enrichment of trades with product status.

Two flavours:

* against the *final* latest status (``prices_with_latest_status``,
  ``enrich_prices``), a many-to-one left join on the product id;
* *as of the trade's own cycle* (``status_as_of`` and
  ``enrich_as_of_cycle``), which is what a streaming job sees: a trade of
  cycle ``c`` meets the last status of its product from cycles ``<= c``,
  including a status that arrived later in the same cycle.

The as-of join never windows over trades.  It first reduces the trades to
their distinct ``(product_id, cycle_id)`` keys and the status to its last
row per ``(id, cycle_id)``, resolves the as-of match on that small keyed
table with a window partitioned by product (at most two rows per product
and cycle, so a hot product cannot make one task large), and then joins
the trades back on the equality ``(product_id, cycle_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.status import DEFAULT_MIN_SLIPPAGE

ENRICHED = ["cycle_id", "partition", "offset", "product_id", "time", "price", "last_size", "quote_currency"]
STATUS_CARRIED = ["quote_currency", "max_slippage_percentage"]


def prices_with_latest_status(prices: DataFrame, latest: DataFrame) -> DataFrame:
    """Every trade left-joined to its product's final latest status."""
    st = latest.select(F.col("id"), *STATUS_CARRIED)
    joined = prices.join(st, prices["product_id"] == st["id"], "left")
    return joined.select(
        "partition", "offset", "product_id", "time", "price", "last_size", *STATUS_CARRIED
    )


def enrich_prices(prices: DataFrame, latest: DataFrame, min_slippage: float = DEFAULT_MIN_SLIPPAGE) -> DataFrame:
    """Trades whose product's latest status has ``max_slippage_percentage >= min_slippage``.

    The filter rejects nulls, so Catalyst turns the left join into an inner one.
    """
    j = prices_with_latest_status(prices, latest)
    return j.where(F.col("max_slippage_percentage") >= F.lit(min_slippage)).select(
        "partition", "offset", "product_id", "time", "price", "last_size", "quote_currency"
    )


def status_as_of(keys: DataFrame, statuses: DataFrame) -> DataFrame:
    """The status each ``(product_id, cycle_id)`` key sees at the end of its cycle.

    ``keys`` holds ``product_id, cycle_id`` (duplicates allowed); ``statuses``
    holds decoded status rows with ``id, cycle_id, offset`` and the carried
    fields, plus an optional ``arrival`` struct that orders rows within a
    cycle (default ``offset``).  Returns one row per distinct key with
    ``has_status`` and the carried fields of the matched row (null when
    the product had no status yet).
    """
    order = F.col("arrival") if "arrival" in statuses.columns else F.col("offset")
    # A status row outside any cycle (null cycle_id) never applies.
    per_cycle = (
        statuses.where(F.col("id").isNotNull() & F.col("cycle_id").isNotNull())
        .groupBy(F.col("id").alias("product_id"), "cycle_id")
        .agg(F.max_by(F.struct(*[F.col(c) for c in STATUS_CARRIED]), order).alias("_st"))
        .withColumn("_kind", F.lit(0))
    )
    wanted = (
        keys.where(F.col("product_id").isNotNull())
        .select("product_id", "cycle_id")
        .distinct()
        .select("product_id", "cycle_id", F.lit(None).cast(per_cycle.schema["_st"].dataType).alias("_st"),
                F.lit(1).alias("_kind"))
    )
    # Status of a cycle sorts before that cycle's trades, so it applies to all of them.
    w = (
        Window.partitionBy("product_id")
        .orderBy("cycle_id", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    resolved = per_cycle.unionByName(wanted).select(
        "product_id", "cycle_id", "_kind", F.last("_st", ignorenulls=True).over(w).alias("_st")
    )
    return resolved.where(F.col("_kind") == 1).select(
        "product_id",
        "cycle_id",
        F.col("_st").isNotNull().alias("has_status"),
        *[F.col("_st")[c].alias(c) for c in STATUS_CARRIED],
    )


def join_as_of(trades: DataFrame, statuses: DataFrame) -> DataFrame:
    """Trades with the as-of-cycle status columns (left join; nulls when none)."""
    asof = status_as_of(trades, statuses)
    return trades.join(asof, ["product_id", "cycle_id"], "left")


def passes(min_slippage: float = DEFAULT_MIN_SLIPPAGE):
    return F.col("max_slippage_percentage") >= F.lit(min_slippage)


def enrich_as_of_cycle(prices: DataFrame, statuses: DataFrame, min_slippage: float = DEFAULT_MIN_SLIPPAGE) -> DataFrame:
    """Trades kept by the status of their own cycle, with that status's quote currency."""
    asof = status_as_of(prices, statuses).where(passes(min_slippage))
    joined = prices.join(asof.drop("has_status", "max_slippage_percentage"), ["product_id", "cycle_id"], "inner")
    return joined.select(*ENRICHED)


def dropped_trades_by_reason(prices: DataFrame, statuses: DataFrame, min_slippage: float = DEFAULT_MIN_SLIPPAGE) -> DataFrame:
    """Count of trades the as-of enrichment drops, by the reason they drop."""
    j = join_as_of(prices.select("product_id", "cycle_id"), statuses)
    reason = (
        F.when(~F.coalesce(F.col("has_status"), F.lit(False)), F.lit("no_status"))
        .when(F.col("max_slippage_percentage").isNull(), F.lit("blank_slippage"))
        .when(~passes(min_slippage), F.lit("below_threshold"))
    )
    return (
        j.select(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("trades"))
    )


def only_live(df: DataFrame, cycles: DataFrame) -> DataFrame:
    """Rows whose cycle is marked live in the poll cycles table."""
    live = cycles.where(F.col("live")).select("cycle_id")
    return df.join(live, "cycle_id", "left_semi")
