"""Latest rows per product, kept as streaming state.

A stream of messages is reduced to one row per key, the last by arrival.  The
state store is the only copy of these rows: the query has no output, and readers
load the state of the last complete micro-batch from the query's checkpoint.  A
query that is started again from its checkpoint continues from there.  Rows
compare by their place in the log, so neither the order in which files are read
nor a message that arrives twice changes the result.  Keys never expire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.functions import codec
from tidemark.operators import decode
from tidemark.sources.cycle_log import path_exists

ARRIVAL = ["cycle_id", "offset", "partition"]
STATUS_COLUMNS = [c for c in schemas.STATUS_FIELDS if c != "id"]
#: What the board shows of a product's latest trade and of its latest status.
TRADE_ON_BOARD = ["price", "last_size", "time", "side", "best_bid", "best_ask", "open_24h"]
STATUS_ON_BOARD = ["quote_currency", "status", "max_slippage_percentage"]


def latest_rows(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key, the last row by arrival as the struct ``row``; for streams and tables."""
    return rows.groupBy(*keys).agg(F.max(F.struct(*ARRIVAL, *columns)).alias("row"))


def latest_statuses(log: DataFrame) -> DataFrame:
    """The latest whole status row of each product id."""
    return latest_rows(decode.decode_statuses(log).where("id IS NOT NULL"), ["id"], STATUS_COLUMNS)


def latest_trades_and_statuses(log: DataFrame) -> DataFrame:
    """The latest trade and the latest status of each product, as one row for each ``topic``."""
    decoded = decode.demux_with_reason(log).where("reason IS NULL")

    def typed(wire: str, schema: T.StructType, name: str) -> Column:
        return codec.convert_field(F.col(wire)[name], schema[name]).alias(name)

    is_trade = F.col("topic") == "price"
    rows = decoded.select(
        *ARRIVAL,
        "topic",
        F.when(is_trade, typed("_pp", schemas.PRICE, "product_id")).otherwise(typed("_sp", schemas.STATUS, "id")).alias("product_id"),
        F.when(is_trade, F.struct(*[typed("_pp", schemas.PRICE, c) for c in TRADE_ON_BOARD])).alias("trade"),
        F.when(~is_trade, F.struct(*[typed("_sp", schemas.STATUS, c) for c in STATUS_ON_BOARD])).alias("product"),
    )
    return latest_rows(rows.where("product_id IS NOT NULL"), ["product_id", "topic"], ["trade", "product"])


def start(latest: DataFrame, checkpoint: str, available_now: bool = True):
    """Start the query that keeps ``latest``, the rows of a stream by ``latest_rows``."""
    writer = latest.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()


def kept(spark: SparkSession, latest: DataFrame, checkpoint: str) -> DataFrame:
    """The rows of ``latest`` after the last complete micro-batch; none before the first."""
    if not path_exists(spark, f"{checkpoint}/state/0/_metadata/metadata"):
        return spark.createDataFrame([], latest.schema)
    return spark.read.format("statestore").load(checkpoint).select("key.*", F.col("value.max").alias("row"))


def status_table(latest: DataFrame) -> DataFrame:
    """Kept statuses as one row per ``id`` with the place in the log each comes from."""
    return latest.select("id", "row.*")


def market_board(latest: DataFrame) -> DataFrame:
    """Each traded product's latest trade and quote beside its latest status, from the kept rows of both."""
    both = latest.groupBy("product_id").agg(F.max("row.trade").alias("trade"), F.max("row.product").alias("product"))
    traded = both.where("trade IS NOT NULL")
    return traded.select("product_id", "trade.*", "product.*")
