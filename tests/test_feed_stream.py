"""The publishing stream and the whole way from frames to summaries, on frames made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from tidemark import jobs, schemas

from compare import assert_same, duck
from tidemark.plans.feed_reference_sql import FEED_TO_TOPICS_SQL

T0 = datetime(2026, 1, 1, 12)


def _status(product, slippage):
    return {"id": product, "quote_currency": product[-3:], "max_slippage_percentage": slippage}


def _ticker(product, seconds, size):
    time = (T0 + timedelta(seconds=seconds)).isoformat() + ".000000Z"
    return {"type": "ticker", "product_id": product, "time": time, "price": "1", "last_size": size, "trade_id": 1, "sequence": 1}


FRAMES = [
    (0.1, "a", 1, _ticker("A-USD", 0, "1")),
    (0.9, "a", 2, {"type": "status", "products": [_status("A-USD", "0.02"), _status("B-EUR", "0.01"), _status("A-USD", "0.05")]}),
    (1.0, "a", 3, _ticker("B-EUR", 1, "8")),
    (1.5, "b", 1, {"type": "heartbeat"}),
    (3.2, "b", 2, _ticker("A-USD", -3600, "4")),
    (3.2, "a", 4, _ticker("A-USD", 3, "2")),
    (3601.0, "b", 3, {"type": "status", "products": [_status("B-EUR", "0.02")]}),
    (3602.5, "b", 4, _ticker("A-USD", 3600, "16")),
    (3602.9, "b", 5, _ticker("B-EUR", 3500, "0.5")),
]


def _frames(spark, rows=FRAMES):
    return spark.createDataFrame([(c, n, T0 + timedelta(seconds=s), json.dumps(f)) for s, c, n, f in rows], schemas.FEED_FRAMES)


def test_frames_to_summaries(spark, tmp_path):
    _frames(spark).write.parquet(str(tmp_path / "feed_frames.parquet"))
    found = {(r.now, r.quote_currency): (r.volume, r.trades) for r in jobs.feed_to_summary(spark, str(tmp_path)).collect()}
    at = lambda s: T0 + timedelta(seconds=s)
    # A status counts for its whole second; the trade an hour old at second 4 isn't retained.
    assert found == {(at(1), "USD"): (1.0, 1), (at(4), "USD"): (3.0, 2), (at(3603), "USD"): (16.0, 1), (at(3603), "EUR"): (0.5, 1)}


def test_stored_frames_are_published_as_a_stream(spark, small_dir):
    assert_same(jobs.publish_feed(spark, small_dir), duck(small_dir), FEED_TO_TOPICS_SQL, ("value",))
