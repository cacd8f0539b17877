"""The streaming market job against the five-cycle scenario and the batch backfill."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tidemark.plans import market as plans
from tidemark.streaming import status as status_stream

from market_rows import (
    POLL_CYCLES,
    SCENARIO_SUMMARIES,
    as_set,
    scenario_log,
    scenario_poll_cycles,
)


def test_backfill_equals_stream(spark):
    backfill = plans.summary_backfill(scenario_log(spark), scenario_poll_cycles(spark))
    assert as_set(backfill) == SCENARIO_SUMMARIES


def test_nothing_is_kept_before_the_first_batch(spark, tmp_path):
    latest = status_stream.latest_trades_and_statuses(scenario_log(spark))
    assert status_stream.market_board(status_stream.kept(spark, latest, str(tmp_path / "none"))).isEmpty()
