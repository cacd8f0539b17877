"""Each batch job equals its reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from tidemark import jobs
from tidemark.plans import positions_reference_sql as positions_ref
from tidemark.plans import reference_sql as ref

from compare import assert_same, duck

CASES = {
    "topic_filter": (jobs.topic_filter, ref.TOPIC_FILTER_SQL),
    "start_earliest_scan": (jobs.start_earliest_scan, ref.START_EARLIEST_SCAN_SQL),
    "start_latest_scan": (jobs.start_latest_scan, ref.START_LATEST_SCAN_SQL),
    "start_relative_time_scan": (jobs.start_relative_time_scan, ref.START_RELATIVE_TIME_SCAN_SQL),
    "consumer_start_positions": (jobs.consumer_start_positions, positions_ref.CONSUMER_START_POSITIONS_SQL),
    "live_gate_by_offsets": (jobs.live_gate_by_offsets, positions_ref.LIVE_GATE_BY_OFFSETS_SQL),
    "payload_text": (jobs.payload_text, ref.PAYLOAD_TEXT_SQL),
    "decode_price_topic": (jobs.decode_price_topic, ref.DECODE_PRICE_TOPIC_SQL),
    "decode_status_topic": (jobs.decode_status_topic, ref.DECODE_STATUS_TOPIC_SQL),
    "message_rejects": (jobs.message_rejects, ref.MESSAGE_REJECTS_SQL),
    "topic_demux": (jobs.topic_demux, ref.TOPIC_DEMUX_SQL),
    "duplicate_price_messages": (jobs.duplicate_price_messages, ref.DUPLICATE_PRICE_MESSAGES_SQL),
    "latest_product_status": (jobs.latest_product_status, ref.LATEST_PRODUCT_STATUS_SQL),
    "status_updates_per_cycle": (jobs.status_updates_per_cycle, ref.STATUS_UPDATES_PER_CYCLE_SQL),
    "status_change_log": (jobs.status_change_log, ref.STATUS_CHANGE_LOG_SQL),
    "slippage_eligible_products": (jobs.slippage_eligible_products, ref.SLIPPAGE_ELIGIBLE_PRODUCTS_SQL),
    "prices_with_latest_status": (jobs.prices_with_latest_status, ref.PRICES_WITH_LATEST_STATUS_SQL),
    "enrich_prices": (jobs.enrich_prices, ref.ENRICH_PRICES_SQL),
    "enrich_as_of_cycle": (jobs.enrich_as_of_cycle, ref.ENRICH_AS_OF_CYCLE_SQL),
    "dropped_trades_by_reason": (jobs.dropped_trades_by_reason, ref.DROPPED_TRADES_BY_REASON_SQL),
    "enriched_trades_backfill": (jobs.enriched_trades_backfill, ref.ENRICHED_TRADES_BACKFILL_SQL),
    "cycle_clock": (jobs.cycle_clock, ref.CYCLE_CLOCK_SQL),
    "currency_summary": (jobs.currency_summary, ref.CURRENCY_SUMMARY_SQL),
    "touched_currencies_per_cycle": (jobs.touched_currencies_per_cycle, ref.TOUCHED_CURRENCIES_PER_CYCLE_SQL),
    "window_summary_at": (jobs.window_summary_at, ref.WINDOW_SUMMARY_AT_SQL),
    "summary_backfill": (jobs.summary_backfill, ref.SUMMARY_BACKFILL_SQL),
    "summary_at_cycle": (jobs.summary_at_cycle, ref.SUMMARY_AT_CYCLE_SQL),
    "retained_history_at_cycle": (jobs.retained_history_at_cycle, ref.RETAINED_HISTORY_AT_CYCLE_SQL),
    "history_expiry_schedule": (jobs.history_expiry_schedule, ref.HISTORY_EXPIRY_SCHEDULE_SQL),
    "late_trades_audit": (jobs.late_trades_audit, ref.LATE_TRADES_AUDIT_SQL),
    "summary_upsert_table": (jobs.summary_upsert_table, ref.SUMMARY_UPSERT_TABLE_SQL),
    "stale_currency_summaries": (jobs.stale_currency_summaries, ref.STALE_CURRENCY_SUMMARIES_SQL),
}


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, small_dir, odd_dir, name, tables):
    folder = small_dir if tables == "small" else odd_dir
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck(folder), sql)
