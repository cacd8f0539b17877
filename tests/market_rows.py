"""Small made-up market logs for tests: a handful of products over a few poll cycles."""

from __future__ import annotations

import json
from datetime import datetime, timezone


from tidemark import schemas

POLL_CYCLES = "cycle_id bigint, polled_at timestamp, live boolean"


def at(hhmm: str, day: str = "2026-01-01") -> datetime:
    return datetime.fromisoformat(f"{day}T{hhmm}:00+00:00").astimezone(timezone.utc)


def price(product: str, hhmm: str, size: str, day: str = "2026-01-01") -> tuple[str, str, bytes]:
    body = {"product_id": product, "time": f"{day}T{hhmm}:00.000000Z", "price": "100", "last_size": size,
            "side": "buy", "sequence": 1, "trade_id": 1}
    return ("price", product, json.dumps(body).encode())


def status(product: str, slippage: str) -> tuple[str, str, bytes]:
    body = {"id": product, "quote_currency": product.rsplit("-", 1)[1], "status": "online",
            "max_slippage_percentage": slippage, "post_only": False}
    return ("status", product, json.dumps(body).encode())


def envelope_rows(cycles: dict[int, list[tuple[str, str, bytes]]], clock: dict[int, datetime]):
    """Envelope rows with rising offsets in one partition, messages in list order."""
    rows, offset = [], 0
    for cycle_id in sorted(cycles):
        for topic, key, value in cycles[cycle_id]:
            rows.append((key.encode(), value, topic, 0, offset, clock[cycle_id], cycle_id))
            offset += 1
    return rows


# The five-cycle scenario: a 60-minute window, threshold 0.02.  Cycle 1 is
# catch-up; in cycle 2 the status messages arrive after the trades.
SCENARIO = {
    1: [
        status("A-USD", "0.02"), status("B-USD", "0.03"), status("C-EUR", "0.05"),
        status("D-USD", "0.01"), status("E-USD", ""),
        price("A-USD", "09:30", "1"), price("C-EUR", "09:40", "2"), price("D-USD", "09:41", "4"),
        price("E-USD", "09:42", "4"), price("Z-USD", "09:43", "4"),
    ],
    2: [price("B-USD", "10:05", "0.5"), price("D-USD", "10:06", "8"), status("D-USD", "0.02"), status("Z-USD", "0.03")],
    3: [status("B-USD", ""), price("B-USD", "10:25", "16"), price("A-USD", "10:29", "0.25"), price("A-USD", "10:29", "0.25")],
    4: [status("F-GBP", "0.02")],
    5: [price("A-USD", "09:00", "32"), price("C-EUR", "09:10", "32"), price("F-GBP", "11:30", "")],
}
SCENARIO_CLOCK = {1: at("10:00"), 2: at("10:10"), 3: at("10:30"), 4: at("10:45"), 5: at("11:05")}
SCENARIO_LIVE = {1: False, 2: True, 3: True, 4: True, 5: True}

# (cycle, currency, volume, trades, products, first, last) emitted by the job.
SCENARIO_SUMMARIES = {
    (2, "USD", 9.5, 3, 3, at("09:30"), at("10:06")),
    (3, "USD", 9.0, 4, 3, at("10:05"), at("10:29")),
    (5, "USD", 8.5, 3, 2, at("10:06"), at("10:29")),
    (5, "GBP", 0.0, 1, 1, at("11:30"), at("11:30")),
}


def scenario_log(spark, cycles=None):
    cycles = cycles or SCENARIO
    return spark.createDataFrame(envelope_rows(cycles, SCENARIO_CLOCK), schemas.ENVELOPE)


def scenario_poll_cycles(spark):
    rows = [(c, SCENARIO_CLOCK[c], SCENARIO_LIVE[c]) for c in sorted(SCENARIO_CLOCK)]
    return spark.createDataFrame(rows, POLL_CYCLES)


def as_set(df) -> set:
    out = set()
    for r in df.collect():
        vals = []
        for v in r:
            if isinstance(v, datetime):
                v = v.replace(tzinfo=timezone.utc) if v.tzinfo is None else v.astimezone(timezone.utc)
            if isinstance(v, float):
                v = round(v, 9)
            vals.append(v)
        out.add(tuple(vals))
    return out


