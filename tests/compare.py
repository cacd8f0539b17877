"""Row-for-row comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ("topic_log", "poll_cycles", "feed_frames", "price_lines")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # Sums may differ in the last bits with the order of addition.
        return float(f"{v:.10g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _canonical_json(text):
    """JSON text in one canonical form, so member order and spacing do not matter."""
    if text is None:
        return None
    return json.dumps(_numbers(json.loads(text)), sort_keys=True)


def _numbers(v):
    if isinstance(v, dict):
        return {k: _numbers(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_numbers(x) for x in v]
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return v


def _row(values, cols, json_cols):
    return tuple(_canonical_json(v) if c in json_cols else _norm(v) for c, v in zip(cols, values))


def spark_rows(df, json_cols=()) -> tuple[list[str], Counter]:
    rows = df.collect()
    cols = list(df.columns)
    return cols, Counter(_row(r, cols, json_cols) for r in rows)


def duck_rows(con, sql: str, json_cols=()) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, Counter(_row(r, cols, json_cols) for r in rel.fetchall())


def assert_same(df, con, sql: str, json_cols=()) -> int:
    """Assert equal columns and equal multisets of rows; return the row count.

    Columns named in ``json_cols`` hold JSON text and compare as parsed JSON.
    """
    s_cols, s_rows = spark_rows(df, json_cols)
    d_cols, d_rows = duck_rows(con, sql, json_cols)
    assert s_cols == d_cols, (s_cols, d_cols)
    only_spark = s_rows - d_rows
    only_duck = d_rows - s_rows
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in the reference, e.g. {list(only_duck)[:3]}"
    )
    return sum(s_rows.values())
