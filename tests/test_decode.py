"""Decoding rules on small hand-built messages, including malformed ones made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import PySparkException

from tidemark import schemas
from tidemark.functions import codec
from tidemark.operators import decode

XST = T.StructType(
    [T.StructField("x", T.DoubleType()), T.StructField("s", T.StringType()), T.StructField("t", T.TimestampType())]
)


def _decode(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, value binary")
    rows = codec.with_decoded(df, XST, binary_col="value", keep=["i"]).orderBy("i").collect()
    return {r.i: r for r in rows}


def test_edge_cases(spark):
    payloads = [
        b'{"x":"1.5"}', b'{"x":"","s":""}', b'{"x":null}', b"{}", b'{"x":"1","extra":2}', b'{"x":1.50}',
        b'{"t":"2026-01-01T00:00:00.123456999Z"}', b'{"x":"abc"}', b'{"x":" "}', b"{bad", b"", b"\xff\xfe",
        None, b'[{"x":"1"}]', b'{"x":"NaN"}', b'{"t":"2026-01-01 00:00:00"}',
    ]
    r = _decode(spark, payloads)
    assert (r[0].x, r[0].reason) == (1.5, None)
    assert (r[1].x, r[1].s, r[1].reason) == (None, "", None)
    assert (r[2].x, r[2].reason) == (None, None)
    assert (r[3].x, r[3].s, r[3].t, r[3].reason) == (None, None, None, None)
    assert (r[4].x, r[4].reason) == (1.0, None)
    assert (r[5].x, r[5].reason) == (1.5, None)
    assert r[6].t == datetime(2026, 1, 1, 0, 0, 0, 123456) and r[6].reason is None
    assert r[7].reason == r[8].reason == "bad_number"
    assert r[9].reason == r[10].reason == "not_json"
    assert r[11].reason == "invalid_utf8"
    assert 12 not in r  # a null payload is neither a row nor a reject
    assert r[13].reason == "not_json"
    assert r[14].reason is None and r[14].x != r[14].x  # NaN converts
    assert r[15].reason == "bad_time"


def test_loose_json_is_rejected(spark):
    # Malformed on purpose: forms that lenient readers and casts accept.
    payloads = [b'{"x":"1.5d"}', b'{"x":"1f"}', b'{"x":"0x1p3"}', b'{"x":"\\t1"}', b"{'x':'1'}", b'{"x":"1"}{"x":"2"}', b'{"x":"1"} end', b'{"x":"1"},{"x":"2"}']
    rows = _decode(spark, payloads)
    assert all(r.reason is not None for r in rows.values()), rows
    fine = _decode(spark, [b'{"x":"1e3"}', b'{"x":-2.50 }', b' {"x":"1","o":{"a":{}}} \n'])
    assert [(r.x, r.reason) for r in fine.values()] == [(1000.0, None), (-2.5, None), (1.0, None)]


def test_bare_numbers_keep_their_text(spark):
    df = spark.createDataFrame([('{"x": 9.249020, "s": "\\"x\\": 1.0"}',)], "j string")
    row = df.select(codec.parse_wire(F.col("j"), XST).alias("p")).select("p.x", "p.s").first()
    assert (row.x, row.s) == ("9.249020", '"x": 1.0')


def _log(spark, rows):
    return spark.createDataFrame(
        [(None, v, t, 0, o, datetime(2026, 1, 1), 1) for o, (t, v) in enumerate(rows)], schemas.ENVELOPE
    )


def test_demux_ignores_other_topics_and_keeps_columns(spark):
    log = _log(spark, [("other", b'{"product_id":"A-USD"}')])
    out = decode.topic_demux(log)
    assert out.count() == 0
    assert out.columns == ["topic", "partition", "offset", "cycle_id", "product_id", "time", "price", "last_size",
                           "id", "quote_currency", "max_slippage_percentage"]


def test_rejects_and_strict_mode(spark):
    log = _log(spark, [
        ("price", b'{"product_id":"A-USD","price":"1"}'),
        ("price", b'{"product_id":"A-USD","price":"abc"}'),
        ("status", b'{"id":"A-USD","max_slippage_percentage":" "}'),
        ("price", b'{"time":"soon"}'),
        ("price", None),
    ])
    rejects = {(r.topic, r.offset): r.reason for r in decode.message_rejects(log).collect()}
    assert rejects == {("price", 1): "bad_number", ("status", 2): "bad_number", ("price", 3): "bad_time"}
    # The job stops in whichever task meets a rejected price message first,
    # so the error names one of them: offset 1 (bad number) or 3 (bad time).
    with pytest.raises(PySparkException,
                       match=r"price message at partition=0, offset=(1: bad_number|3: bad_time)"):
        decode.decode_prices_strict(log).collect()
    clean = _log(spark, [("price", b'{"product_id":"A-USD","price":"1"}'), ("price", None)])
    assert [r.price for r in decode.decode_prices_strict(clean).collect()] == [1.0]


def _lines(spark, lines):
    return spark.createDataFrame([("f1", i + 1, line) for i, line in enumerate(lines)], schemas.PRICE_LINES)


def test_capture_lines(spark):
    # Capture lines with a byte-order mark, stray white space, junk and a cut-off last record.
    lines = _lines(spark, [
        '﻿{"type":"ticker","product_id":"A-USD","price":"2.5","time":"2026-01-01T00:00:00.000001Z"}',
        '  {"type":"ticker","product_id":"B-USD","price":3}\r',
        "",
        "   ",
        "not json",
        '{"type":"ticker","price":"x"}',
        '{"type":"ticker","product_id":"C-USD","pri',
    ])
    loaded = {r.line_no: (r.product_id, r.price) for r in decode.jsonl_price_load(lines).collect()}
    assert loaded == {1: ("A-USD", 2.5), 2: ("B-USD", 3.0)}
    rejects = {r.line_no: r.reason for r in decode.price_line_rejects(lines).collect()}
    assert rejects == {5: "not_json", 6: "bad_number", 7: "not_json"}


def test_schema_profile_and_inference(spark):
    lines = _lines(spark, [
        '{"type":"ticker","price":"1.5","sequence":7,"extra":null,"flags":[1],"meta":{"a":true}}',
        '{"type":"ticker","price":2,"sequence":8,"ok":false}',
        "junk",
    ])
    profile = {r.field: (r.lines, list(r.kinds)) for r in decode.price_schema_profile(lines).collect()}
    assert profile == {
        "type": (2, ["string"]), "price": (2, ["number", "string"]), "sequence": (2, ["number"]),
        "extra": (1, ["null"]), "flags": (1, ["array"]), "meta": (1, ["object"]), "ok": (1, ["boolean"]),
    }
    inferred = decode.price_lines_inferred(lines)
    types = dict((f.name, f.dataType) for f in inferred.schema.fields)
    assert types["price"] == T.StringType() and types["sequence"] == T.LongType()
    assert sorted(r.price for r in inferred.collect()) == ["1.5", "2"]
    extended = decode.decode_payloads_extended(lines)
    assert {"ok", "flags", "meta", "extra", "type"} <= set(extended.columns)
    assert sorted(r.price for r in extended.collect()) == [1.5, 2.0]


def test_inference_keeps_names_that_differ_in_case_or_spell_a_type(spark):
    lines = _lines(spark, [
        '{"Price":1.5,"price":"x","VOID":3,"a b":{"DECIMAL(1,2)":[1],"q`t":null},"empty":null}',
        '{"VOID":4.25,"price":"y","OBJECT":true}',
    ])
    rows = decode.price_lines_inferred(lines).orderBy("line_no")
    assert set(rows.columns) == {"file_name", "line_no", "Price", "price", "VOID", "a b", "empty", "OBJECT"}
    place = {name: i for i, name in enumerate(rows.columns)}
    first, second = rows.collect()
    assert [first[place[n]] for n in ("Price", "price", "VOID", "empty", "OBJECT")] == [1.5, "x", 3.0, None, None]
    assert first[place["a b"]].asDict() == {"DECIMAL(1,2)": [1], "q`t": None}
    assert [second[place[n]] for n in ("Price", "price", "VOID", "OBJECT")] == [None, "y", 4.25, True]
