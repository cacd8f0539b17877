"""Decoding of the topic log and of capture files into typed tables.

All decoding is column expressions (``from_json`` against the wire schema,
then validation and casts), so it runs inside whole-stage codegen on the
executors and the Parquet scan prunes every envelope column it does not
need.  Each decode yields the typed rows and a quarantine of rejected
messages with the first failing check as ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.functions import codec

POSITION = ["partition", "offset", "cycle_id"]


def _decoded(log: DataFrame, topic: str, schema: T.StructType) -> DataFrame:
    msgs = log.where(F.col("topic") == F.lit(topic))
    return codec.with_decoded(msgs, schema, binary_col="value", keep=POSITION)


def decode_topic_with_reason(log: DataFrame, topic: str, schema: T.StructType) -> DataFrame:
    """Every non-null message of ``topic``: position, typed fields and reject reason."""
    return _decoded(log, topic, schema)


def decode_prices(log: DataFrame) -> DataFrame:
    """Typed trades of the price topic with their log position; rejects removed."""
    d = _decoded(log, "price", schemas.PRICE)
    return d.where(F.col("reason").isNull()).drop("reason")


def decode_statuses(log: DataFrame) -> DataFrame:
    """Typed product status rows of the status topic with their log position."""
    d = _decoded(log, "status", schemas.STATUS)
    return d.where(F.col("reason").isNull()).drop("reason")


def price_rejects(log: DataFrame) -> DataFrame:
    d = _decoded(log, "price", schemas.PRICE)
    return d.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def decode_prices_strict(log: DataFrame) -> DataFrame:
    """Typed trades; the job fails on a rejected message, naming it and its reason.

    The check is a filter evaluated with the decode in the same pass:
    ``raise_error`` fires inside the first task that meets a rejected row, so
    the job stops there and returns nothing, and a clean log costs no extra
    scan.  With several rejected messages the one named is the one met first
    by any task.
    """
    d = _decoded(log, "price", schemas.PRICE)
    message = F.concat(
        F.lit("cannot decode price message at partition="), F.col("partition").cast("string"),
        F.lit(", offset="), F.col("offset").cast("string"), F.lit(": "), F.col("reason"),
    )
    checked = d.where(F.when(F.col("reason").isNotNull(), F.raise_error(message)).isNull())
    return checked.drop("reason")


def demux_with_reason(log: DataFrame) -> DataFrame:
    """One pass over the log decoding both topics side by side.

    Each row is parsed only against its own topic's wire schema (the
    ``from_json`` sits under a ``when`` on the topic), so the log is read
    once for both typed outputs.
    """
    msgs = log.where(F.col("topic").isin("price", "status") & F.col("value").isNotNull())
    valid, text = codec.payload_text(F.col("value"))
    topic = F.col("topic")
    price_p = F.when(topic == F.lit("price"), codec.parse_wire(text, schemas.PRICE))
    status_p = F.when(topic == F.lit("status"), codec.parse_wire(text, schemas.STATUS))
    keep = ["topic", "partition", "offset", "cycle_id", "value"]
    staged = codec.evaluate_once(msgs, keep, {"_valid": valid, "_pp": price_p, "_sp": status_p})
    preason = codec.reject_reason(F.col("_valid"), F.col("_pp"), schemas.PRICE)
    sreason = codec.reject_reason(F.col("_valid"), F.col("_sp"), schemas.STATUS)
    return staged.select(
        *keep, "_pp", "_sp",
        F.when(topic == "price", preason).otherwise(sreason).alias("reason"),
    )


def _field(struct_col: str, schema: T.StructType, name: str) -> Column:
    field = schema[name]
    return codec.convert_field(F.col(struct_col)[name], field)


def topic_demux(log: DataFrame) -> DataFrame:
    """Decoded price and status rows of the mixed log in one table."""
    d = demux_with_reason(log).where(F.col("reason").isNull())
    return d.select(
        "topic", "partition", "offset", "cycle_id",
        _field("_pp", schemas.PRICE, "product_id").alias("product_id"),
        _field("_pp", schemas.PRICE, "time").alias("time"),
        _field("_pp", schemas.PRICE, "price").alias("price"),
        _field("_pp", schemas.PRICE, "last_size").alias("last_size"),
        _field("_sp", schemas.STATUS, "id").alias("id"),
        _field("_sp", schemas.STATUS, "quote_currency").alias("quote_currency"),
        _field("_sp", schemas.STATUS, "max_slippage_percentage").alias("max_slippage_percentage"),
    )


def message_rejects(log: DataFrame) -> DataFrame:
    """Quarantine of price and status messages that cannot be decoded."""
    d = demux_with_reason(log).where(F.col("reason").isNotNull())
    return d.select("topic", "partition", "offset", "reason", "value")


def payload_text(log: DataFrame) -> DataFrame:
    """Every payload as UTF-8 text with a validity flag; nothing trimmed."""
    valid, text = codec.payload_text(F.col("value"))
    return log.select("topic", "partition", "offset", valid.alias("valid_utf8"), text.alias("text"))


# The price record as sent: decimals, strings and time still text, the two
# counters as integers.
PRICE_WIRE = T.StructType(
    [
        T.StructField(f.name, f.dataType if isinstance(f.dataType, T.LongType) else T.StringType())
        for f in schemas.PRICE.fields
    ]
)


def price_wire_fields(log: DataFrame) -> DataFrame:
    """Price payloads parsed against the wire schema, before any conversion."""
    msgs = log.where((F.col("topic") == "price") & F.col("value").isNotNull())
    valid, text = codec.payload_text(F.col("value"))
    staged = codec.evaluate_once(
        msgs, ["partition", "offset"], {"_valid": valid, "_p": codec.parse_wire(text, schemas.PRICE)}
    )
    ok = staged.where(F.col("_valid") & ~codec.is_not_object(F.col("_p")))
    return ok.select(
        "partition", "offset",
        *[
            (F.col("_p")[f.name].try_cast(f.dataType) if isinstance(f.dataType, T.LongType) else F.col("_p")[f.name]).alias(f.name)
            for f in PRICE_WIRE.fields
        ],
    )


def duplicate_price_messages(log: DataFrame) -> DataFrame:
    """Price messages delivered more than once with identical key and payload bytes.

    Grouping by the raw bytes is a hash aggregate with a map-side partial
    step, so repeated copies collapse before the shuffle.
    """
    msgs = log.where((F.col("topic") == "price") & F.col("value").isNotNull())
    return (
        msgs.groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count_distinct("partition").alias("partitions"),
        )
        .where(F.col("copies") >= 2)
    )


# ---------------------------------------------------------------- capture files

BOM = "\ufeff"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and white space around the text."""
    no_bom = F.regexp_replace(line, f"^{BOM}", "")
    return F.regexp_replace(no_bom, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def decode_price_lines_with_reason(lines: DataFrame) -> DataFrame:
    """Cleaned, non-empty capture lines decoded as trades, with a reject reason."""
    cleaned = lines.select("file_name", "line_no", "line", clean_line(F.col("line")).alias("_clean"))
    cleaned = cleaned.where(F.col("_clean") != F.lit(""))
    return codec.with_decoded(
        cleaned, schemas.PRICE, text_col="_clean", keep=["file_name", "line_no", "line"]
    )


def jsonl_price_load(lines: DataFrame) -> DataFrame:
    d = decode_price_lines_with_reason(lines)
    return d.where(F.col("reason").isNull()).drop("reason", "line")


def price_line_rejects(lines: DataFrame) -> DataFrame:
    d = decode_price_lines_with_reason(lines)
    return d.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def price_lines_strict(lines: DataFrame) -> DataFrame:
    codec.raise_on_rejects(price_line_rejects(lines), ["file_name", "line_no"], "capture line")
    return jsonl_price_load(lines)


# ------------------------------------------------------- no declared schema

def clean_objects(lines: DataFrame) -> DataFrame:
    """Capture lines that are one JSON object once cleaned, with the parsed ``_v``."""
    from tidemark.functions import inference

    cleaned = lines.select("file_name", "line_no", clean_line(F.col("line")).alias("_clean"))
    staged = codec.evaluate_once(cleaned, ["file_name", "line_no", "_clean"],
                                 {"_v": inference.parse_object(F.col("_clean"))})
    return staged.where(F.col("_v").isNotNull())


def price_schema_profile(lines: DataFrame) -> DataFrame:
    """Each top-level member of the capture lines: how many lines have it and its JSON kinds."""
    from tidemark.functions import inference

    return inference.member_profile(clean_objects(lines), "_v").select("field", "lines", "kinds")


def price_lines_inferred(lines: DataFrame) -> DataFrame:
    """Capture lines decoded with the schema inferred from all of them; quoted numbers stay text."""
    from tidemark.functions import inference

    objects = clean_objects(lines).persist()
    schema = inference.inferred_schema(objects, "_v")
    out = objects.select("file_name", "line_no", F.from_json("_clean", schema).alias("_r"))
    return out.select("file_name", "line_no", "_r.*")


def decode_payloads_extended(lines: DataFrame, schema: T.StructType = schemas.PRICE) -> DataFrame:
    """Lines decoded against ``schema`` plus every undeclared member found in the data.

    Declared fields follow the strict rules of the typed decode (rejected
    lines drop out); undeclared members keep the inferred type, text for
    quoted values.
    """
    from tidemark.functions import inference

    objects = clean_objects(lines)
    declared = set(schema.names)
    inferred = inference.inferred_schema(objects, "_v")
    extra = T.StructType([f for f in inferred.fields if f.name not in declared])
    d = decode_price_lines_with_reason(lines) if schema == schemas.PRICE else None
    if d is None:
        cleaned = lines.select("file_name", "line_no", "line", clean_line(F.col("line")).alias("_clean"))
        cleaned = cleaned.where(F.col("_clean") != F.lit(""))
        d = codec.with_decoded(cleaned, schema, text_col="_clean", keep=["file_name", "line_no", "line"])
    ok = d.where(F.col("reason").isNull())
    with_extra = ok.select(
        "file_name", "line_no", *schema.names,
        F.from_json(clean_line(F.col("line")), extra).alias("_x"),
    )
    return with_extra.select("file_name", "line_no", *[F.col(f"`{n}`") for n in with_extra.columns[2:-1]], "_x.*")
