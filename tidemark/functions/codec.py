"""JSON payload decoding as column expressions.

Messages arrive as bytes holding one JSON object.  Decoding happens in
three steps, all JVM-side so whole-stage codegen keeps them fused:

1. the bytes are checked for valid UTF-8 and read as text;
2. the text is parsed against the *wire* schema, where every member is
   text, so quoted decimals, bare numbers and booleans all keep their
   literal form and nothing is lost before validation;
3. each member is validated and converted to its target type.

Every step yields a reject reason instead of raising, so one bad message
becomes a quarantine row rather than a failed job.  Strict callers turn a
non-empty quarantine into an error (see ``raise_on_rejects``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import wire_schema

CORRUPT = "_corrupt_record"

# Reject reasons, in the order they are checked.
INVALID_UTF8 = "invalid_utf8"
NOT_JSON = "not_json"
BAD_NUMBER = "bad_number"
BAD_TIME = "bad_time"

# An ISO-8601 instant: date, 'T', time with optional fraction, then 'Z' or
# an explicit offset.  Fractions longer than microseconds are cut by the cast.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})$"

_NUMERIC = (T.DoubleType, T.FloatType, T.DecimalType)
_INTEGRAL = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def evaluate_once(df: DataFrame, keep, named: dict[str, Column]) -> DataFrame:
    """Select ``keep`` plus ``named`` expressions, each evaluated once per row.

    The expressions go through a one-element ``inline`` (a Generate node).
    Without it the optimizer substitutes a parse into every filter and
    projection that reads it, so one JSON document would be parsed once per
    field check instead of once.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in named.items()]))
    return df.select(*keep, F.inline(packed))


def payload_text(value: Column) -> tuple[Column, Column]:
    """(valid_utf8, text) for a binary payload column.

    valid_utf8 is null for a null payload; text is null unless valid.
    """
    raw = value.cast("string")
    valid = F.when(value.isNull(), F.lit(None).cast("boolean")).otherwise(F.is_valid_utf8(raw))
    return valid, F.when(valid, raw)


def is_one_value(text: Column) -> Column:
    """Whether nothing but white space follows the first JSON object of a text.

    JSON readers stop at the end of an object.  Only texts with something after
    a closing brace are parsed again, as the one element of an array.
    """
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.try_variant_get(array, "$[0]", "variant").isNotNull() & F.try_variant_get(array, "$[1]", "variant").isNull()
    return F.when(text.rlike(r"\}\s*\S"), F.coalesce(alone, F.lit(False))).otherwise(F.lit(True))


def quote_bare_numbers(text: Column, schema: T.StructType) -> Column:
    """Put bare numbers of the schema's numeric members in quotes, so that they keep their literal text."""
    names = "|".join(f.name for f in schema.fields if isinstance(f.dataType, _NUMERIC))
    if not names:
        return text
    number = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
    return F.regexp_replace(text, rf'("(?:{names})"\s*:\s*)({number})(?=\s*[,}}])', '$1"$2"')


def parse_wire(text: Column, schema: T.StructType) -> Column:
    """Parse JSON text against the wire form of ``schema``.

    Numbers keep their literal text.  Text after the object and single-quoted
    names or values make the text invalid.

    The result carries an extra ``_corrupt_record`` member that holds the
    text whenever it is not one JSON object (truncated, array, scalar).
    Empty or blank text parses to a null struct.
    """
    wire = T.StructType(list(wire_schema(schema).fields) + [T.StructField(CORRUPT, T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}
    return F.from_json(F.when(is_one_value(text), quote_bare_numbers(text, schema)), wire, options)


def is_not_object(parsed: Column) -> Column:
    return parsed.isNull() | parsed[CORRUPT].isNotNull()


# Spaces around a number, hexadecimal numbers and type suffixes, which casts accept.
NOT_DECIMAL = r"(?i)^\s|\s$|0x|[0-9.][df]$"


def _bad_number(raw: Column) -> Column:
    # Empty text means null; any other text must convert as a whole.
    return (
        raw.isNotNull()
        & (raw != F.lit(""))
        & (raw.try_cast("double").isNull() | raw.rlike(NOT_DECIMAL))
    )


def _bad_time(raw: Column) -> Column:
    return raw.isNotNull() & (~raw.rlike(ISO_INSTANT) | raw.try_cast("timestamp").isNull())


def convert_field(raw: Column, field: T.StructField) -> Column:
    """Convert one wire member to the field's declared type."""
    dt = field.dataType
    if isinstance(dt, _NUMERIC):
        return F.nullif(raw, F.lit("")).try_cast(dt)
    if isinstance(dt, T.TimestampType):
        return F.when(raw.rlike(ISO_INSTANT), raw.try_cast("timestamp"))
    if isinstance(dt, (T.StringType,)):
        return raw
    return raw.try_cast(dt)


def field_problems(parsed: Column, schema: T.StructType) -> tuple[Column, Column]:
    """(bad_number, bad_time) flags over all fields of ``schema``."""
    bad_num = F.lit(False)
    bad_time = F.lit(False)
    for f in schema.fields:
        raw = parsed[f.name]
        if isinstance(f.dataType, _NUMERIC):
            bad_num = bad_num | F.coalesce(_bad_number(raw), F.lit(False))
        elif isinstance(f.dataType, T.TimestampType):
            bad_time = bad_time | F.coalesce(_bad_time(raw), F.lit(False))
    return bad_num, bad_time


def reject_reason(valid: Column, parsed: Column, schema: T.StructType) -> Column:
    """First failing check, or null when the payload decodes."""
    bad_num, bad_time = field_problems(parsed, schema)
    return (
        F.when(~valid, F.lit(INVALID_UTF8))
        .when(is_not_object(parsed), F.lit(NOT_JSON))
        .when(bad_num, F.lit(BAD_NUMBER))
        .when(bad_time, F.lit(BAD_TIME))
    )


def with_decoded(
    df: DataFrame,
    schema: T.StructType,
    *,
    text_col: str | None = None,
    binary_col: str | None = None,
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Decode a payload column into ``schema`` fields plus a ``reason`` column.

    Give either a binary payload (UTF-8 is checked) or a text column.  The
    result keeps the ``keep`` columns, then every schema field converted,
    then ``reason`` (null for a decoded row).  Null payloads are dropped:
    they are neither data nor a reject.
    """
    if binary_col is not None:
        df = df.where(F.col(binary_col).isNotNull())
        valid, text = payload_text(F.col(binary_col))
    else:
        df = df.where(F.col(text_col).isNotNull())
        valid, text = F.lit(True), F.col(text_col)
    staged = evaluate_once(df, keep, {"_valid": valid, "_p": parse_wire(text, schema)})
    p = F.col("_p")
    return staged.select(
        *keep,
        *[convert_field(p[f.name], f).alias(f.name) for f in schema.fields],
        reject_reason(F.col("_valid"), p, schema).alias("reason"),
    )


def decode_text(text: Column, schema: T.StructType) -> Column:
    """Lenient one-expression decode of JSON text into a typed struct.

    Unusable members become null; use ``with_decoded`` to see rejects.
    """
    p = parse_wire(text, schema)
    return F.when(
        ~is_not_object(p),
        F.struct(*[convert_field(p[f.name], f).alias(f.name) for f in schema.fields]),
    )


def raise_on_rejects(rejects: DataFrame, position: list[str], what: str) -> None:
    """Fail with the position of one rejected row, if any exist.

    ``limit(1)`` lets Spark stop scanning at the first rejected row.
    """
    first = rejects.select(*position, "reason").limit(1).collect()
    if first:
        row = first[0].asDict()
        where = ", ".join(f"{k}={row[k]}" for k in position)
        raise ValueError(f"cannot decode {what} at {where}: {row['reason']}")
