"""Record schemas of the market log and of every derived table.

Every field is nullable, as the exchange may omit any member.  The wire
schema of a record keeps its decimal fields as text, because the exchange
quotes them; conversion happens after parsing (see functions.json_codec).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Envelope of one message of the stored topic log.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("cycle_id", T.LongType()),
    ]
)

POLL_CYCLES = T.StructType(
    [
        T.StructField("cycle_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("live", T.BooleanType()),
    ]
)

FEED_FRAMES = T.StructType(
    [
        T.StructField("connection_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

PRICE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Ticker (trade) record, in the exchange's field order.
PRICE = T.StructType(
    [
        T.StructField("sequence", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("open_24h", T.DoubleType()),
        T.StructField("low_24h", T.DoubleType()),
        T.StructField("high_24h", T.DoubleType()),
        T.StructField("volume_24h", T.DoubleType()),
        T.StructField("volume_30d", T.DoubleType()),
        T.StructField("best_bid", T.DoubleType()),
        T.StructField("best_bid_size", T.DoubleType()),
        T.StructField("best_ask", T.DoubleType()),
        T.StructField("best_ask_size", T.DoubleType()),
        T.StructField("side", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("trade_id", T.LongType()),
        T.StructField("last_size", T.DoubleType()),
    ]
)

# Product status record.  It carries no timestamp or version: arrival order
# (cycle_id, offset) decides which row is the latest.
STATUS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("quote_currency", T.StringType()),
        T.StructField("base_increment", T.DoubleType()),
        T.StructField("quote_increment", T.DoubleType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("status_message", T.StringType()),
        T.StructField("min_market_funds", T.DoubleType()),
        T.StructField("post_only", T.BooleanType()),
        T.StructField("limit_only", T.BooleanType()),
        T.StructField("cancel_only", T.BooleanType()),
        T.StructField("fx_stablecoin", T.BooleanType()),
        T.StructField("type", T.StringType()),
        T.StructField("margin_enabled", T.BooleanType()),
        T.StructField("auction_mode", T.BooleanType()),
        T.StructField("max_slippage_percentage", T.DoubleType()),
    ]
)

PRICE_FIELDS = [f.name for f in PRICE.fields]
STATUS_FIELDS = [f.name for f in STATUS.fields]

# Columns of an enriched trade and of a currency summary.
ENRICHED_COLUMNS = ["product_id", "time", "price", "last_size", "quote_currency"]
SUMMARY_COLUMNS = [
    "quote_currency",
    "volume",
    "trades",
    "unique_product_id",
    "first_trade_at",
    "last_trade_at",
]

# The enriched ("enhanced") trade: a trade with its product's quote currency.
ENHANCED_PRICE = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("last_size", T.DoubleType()),
        T.StructField("quote_currency", T.StringType()),
    ]
)

SUMMARY = T.StructType(
    [
        T.StructField("quote_currency", T.StringType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("trades", T.LongType()),
        T.StructField("unique_product_id", T.LongType()),
        T.StructField("first_trade_at", T.TimestampType()),
        T.StructField("last_trade_at", T.TimestampType()),
    ]
)


def wire_schema(schema: T.StructType) -> T.StructType:
    """The schema a record has on the wire: every field as text.

    Decimals arrive quoted, and reading every member as text also keeps the
    literal of bare numbers and booleans, so conversion and validation can
    happen afterwards with column expressions.
    """
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def empty_like(spark, schema: T.StructType):
    """An empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema)
