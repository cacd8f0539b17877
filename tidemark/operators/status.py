"""Latest product status and the views derived from it.

Status carries no timestamp or version, so arrival order decides: the
latest row of a product is the one with the greatest ``(cycle_id, offset)``.
All of these are keyed aggregations (``max_by`` over a struct) or windows
partitioned by product id; a product's status rows are a small, bounded
set (one snapshot per cycle at most after collapsing), so no partition
grows with the trade volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import schemas

ORDER = ["cycle_id", "offset"]
DEFAULT_MIN_SLIPPAGE = 0.02


def _order_key():
    return F.struct(F.col("cycle_id"), F.col("offset"))


def last_by_keys(df: DataFrame, keys: list[str], order_cols: list[str], cols: list[str]) -> DataFrame:
    """Whole row with the greatest ``order_cols`` per ``keys``.

    ``max_by`` over a struct keeps the row together, so a later null value
    replaces an earlier one.  Partial aggregation runs before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    row = F.struct(*[F.col(c) for c in cols])
    agg = df.groupBy(*keys).agg(F.max_by(row, order).alias("_row"))
    return agg.select(*keys, *[F.col("_row")[c].alias(c) for c in cols if c not in keys])


def latest_product_status(statuses: DataFrame) -> DataFrame:
    """Latest whole status row per id, with the row's cycle_id and offset."""
    keyed = statuses.where(F.col("id").isNotNull())
    cols = ["id", "cycle_id", "offset"] + [c for c in schemas.STATUS_FIELDS if c != "id"]
    out = last_by_keys(keyed, ["id"], ORDER, cols)
    return out.select(*cols)


def status_updates_per_cycle(statuses: DataFrame) -> DataFrame:
    """Per cycle, the products whose status arrived in it, with their last row of that cycle."""
    keyed = statuses.where(F.col("id").isNotNull())
    cols = ["id", "cycle_id", "offset", "quote_currency", "status", "max_slippage_percentage"]
    out = last_by_keys(keyed, ["cycle_id", "id"], ["offset"], cols)
    return out.select("cycle_id", "id", "quote_currency", "status", "max_slippage_percentage", "offset")


def status_change_log(statuses: DataFrame) -> DataFrame:
    """Status messages where any status field differs from the id's previous message.

    ``lag`` over a window partitioned by id: the partition holds one
    product's status messages, whose number is bounded by the snapshot
    rate, not by trading volume.  Comparison is null-safe.
    """
    keyed = statuses.where(F.col("id").isNotNull())
    w = Window.partitionBy("id").orderBy(*ORDER)
    fields = F.struct(*[F.col(c) for c in schemas.STATUS_FIELDS])
    prev = F.lag(fields).over(w)
    staged = keyed.select("id", "cycle_id", "offset", "status", "max_slippage_percentage",
                          fields.alias("_f"), prev.alias("_prev"))
    changed = F.col("_prev").isNull() | ~F.col("_f").eqNullSafe(F.col("_prev"))
    return staged.where(changed).select(
        "id", "cycle_id", "offset", "status", "max_slippage_percentage",
        F.col("_prev")["status"].alias("previous_status"),
        F.col("_prev")["max_slippage_percentage"].alias("previous_max_slippage_percentage"),
    )


def slippage_eligible_products(latest: DataFrame, threshold: float = DEFAULT_MIN_SLIPPAGE) -> DataFrame:
    """Products whose latest status passes ``max_slippage_percentage >= threshold``."""
    return latest.where(F.col("max_slippage_percentage") >= F.lit(threshold)).select(
        "id", "quote_currency", "max_slippage_percentage"
    )
