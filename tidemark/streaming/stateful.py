"""Keyed user state across poll cycles with ``applyInPandasWithState``.

A user callable receives, per key and micro-batch, the clock and the key's
new rows, plus its state from earlier micro-batches, and returns output rows
and the new state.  State is keyed (not one global object), so keys spread over
tasks and the state store checkpoints it.  A key's rows come in Arrow-sized
chunks; a condensing function shrinks each chunk as it arrives, so a hot key's
rows are never gathered whole into memory and chunk sizes change no result.

``trade_tally`` is the callable the registered query uses: per product, the
running count and volume of its trades and the time of the latest one,
emitted for every cycle in which the product traded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Functions of this module travel to the Python workers by value, so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows of one key to fewer rows that the step can total.
Condense = Callable[[pd.DataFrame], pd.DataFrame]
# (key tuple, now, condensed rows, state tuple or None) -> (output frame, new state tuple)
UserStep = Callable[[tuple, pd.Timestamp, pd.DataFrame, tuple | None], tuple[pd.DataFrame, tuple]]


def stateful_transform(
    rows: DataFrame,
    keys: list[str],
    condense: Condense,
    step: UserStep,
    output_schema: T.StructType,
    state_schema: T.StructType,
    clock_col: str = "now",
) -> DataFrame:
    """Run ``step`` per key over a streaming DataFrame, keeping its state between micro-batches."""

    def apply(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        current = state.get if state.exists else None
        parts = [condense(chunk) for chunk in chunks if not chunk.empty]
        if parts:
            rows_of_key = pd.concat(parts, ignore_index=True)
            out, current = step(key, rows_of_key[clock_col].max(), rows_of_key, current)
            if out is not None and not out.empty:
                yield out
        if current is not None:
            state.update(current)

    return rows.groupBy(*keys).applyInPandasWithState(
        apply,
        outputStructType=output_schema,
        stateStructType=state_schema,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


TALLY_OUTPUT = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("cycle_id", T.LongType()),
        T.StructField("now", T.TimestampType()),
        T.StructField("trades", T.LongType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("last_trade_at", T.TimestampType()),
    ]
)
TALLY_STATE = T.StructType(
    [
        T.StructField("trades", T.LongType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("last_trade_at", T.TimestampType()),
    ]
)


def trades_by_cycle(chunk: pd.DataFrame) -> pd.DataFrame:
    """Trades, volume and latest trade time of some of a product's trades, per cycle."""
    return chunk.groupby("cycle_id", as_index=False).agg(
        now=("now", "max"), trades=("cycle_id", "size"), volume=("last_size", "sum"), time=("time", "max")
    )


def trade_tally(key: tuple, now, parts: pd.DataFrame, state: tuple | None):
    """Running trades, volume and latest trade time of one product, per cycle."""
    trades, volume, last = state if state is not None else (0, 0.0, None)
    out = []
    for cycle_id, part in parts.groupby("cycle_id", sort=True):
        trades += int(part["trades"].sum())
        volume += float(part["volume"].sum())
        latest = part["time"].max()
        if pd.notna(latest) and (last is None or pd.isna(last) or latest > last):
            last = latest
        out.append((key[0], int(cycle_id), part["now"].max(), trades, volume, last))
    frame = pd.DataFrame(out, columns=TALLY_OUTPUT.names)
    return frame, (trades, volume, last)
