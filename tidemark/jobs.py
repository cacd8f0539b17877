"""Ready-to-run jobs over a folder of market tables.

Every function takes a ``SparkSession`` and the folder holding
``topic_log``, ``poll_cycles``, ``feed_frames`` and ``price_lines`` (one
Parquet table each) and returns a lazy DataFrame with the job's result.
Parameters keep the defaults of the production jobs: a 60-minute
retention window and a minimum slippage of 0.02.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from tidemark import schemas
from tidemark.functions import transforms
from tidemark.operators import clock as clk
from tidemark.operators import decode, enrich, feed, status, summary
from tidemark.plans import market
from tidemark.session import checkpoint_dir
from tidemark.sources import cycle_log, positions, tables
from tidemark.streaming import feed as feed_stream
from tidemark.streaming.market import run_to_end


def _log(spark, d):
    return tables.read_topic_log(spark, d)


def _cycles(spark, d):
    return tables.read_poll_cycles(spark, d)


# ------------------------------------------------------------------ scans

def topic_filter(spark: SparkSession, tables_dir: str, topic: str = "price") -> DataFrame:
    return tables.topic_filter(_log(spark, tables_dir), topic).select(*tables.ENVELOPE_COLUMNS)


def start_earliest_scan(spark: SparkSession, tables_dir: str, topic: str = "status") -> DataFrame:
    return tables.start_earliest(_log(spark, tables_dir), topic)


def start_latest_scan(spark: SparkSession, tables_dir: str, topic: str = "price",
                      start: datetime = tables.DEFAULT_START) -> DataFrame:
    return tables.start_latest(_log(spark, tables_dir), topic, start)


def start_relative_time_scan(spark: SparkSession, tables_dir: str, topic: str = "price",
                             start: datetime = tables.DEFAULT_START,
                             window: timedelta = tables.DEFAULT_WINDOW) -> DataFrame:
    return tables.start_relative_time(_log(spark, tables_dir), topic, start, window)


def consumer_start_positions(spark: SparkSession, tables_dir: str, start: datetime = tables.DEFAULT_START) -> DataFrame:
    """Where each analytics job starts to read every topic partition, and the end it must reach to be live."""
    return positions.start_positions(_log(spark, tables_dir), start)


def live_gate_by_offsets(spark: SparkSession, tables_dir: str, start: datetime = tables.DEFAULT_START) -> DataFrame:
    """Per poll cycle, the start-up backlog still unread and whether the consumer is live."""
    return positions.live_gate(_log(spark, tables_dir), start)


# ----------------------------------------------------------------- decode

def payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.payload_text(_log(spark, tables_dir))


def price_wire_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.price_wire_fields(_log(spark, tables_dir))


def decode_price_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_prices(_log(spark, tables_dir))


def decode_status_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_statuses(_log(spark, tables_dir))


def decode_price_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trades; the job fails at the first undecodable price message, naming its position."""
    d = decode.decode_prices_strict(_log(spark, tables_dir))
    return d.select("partition", "offset", "product_id", "time", "price", "last_size")


def topic_demux(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.topic_demux(_log(spark, tables_dir))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.message_rejects(_log(spark, tables_dir))


def duplicate_price_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.duplicate_price_messages(_log(spark, tables_dir))


def jsonl_price_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.jsonl_price_load(tables.read_price_lines(spark, tables_dir))


def price_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.price_line_rejects(tables.read_price_lines(spark, tables_dir))


def price_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.price_schema_profile(tables.read_price_lines(spark, tables_dir))


def price_lines_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.price_lines_inferred(tables.read_price_lines(spark, tables_dir))


def decode_payloads_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_payloads_extended(tables.read_price_lines(spark, tables_dir))


# ----------------------------------------------------------------- status

def latest_product_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.latest_product_status(decode.decode_statuses(_log(spark, tables_dir)))


def status_updates_per_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.status_updates_per_cycle(decode.decode_statuses(_log(spark, tables_dir)))


def status_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status.status_change_log(decode.decode_statuses(_log(spark, tables_dir)))


def slippage_eligible_products(spark: SparkSession, tables_dir: str,
                               threshold: float = status.DEFAULT_MIN_SLIPPAGE) -> DataFrame:
    return status.slippage_eligible_products(latest_product_status(spark, tables_dir), threshold)


# ----------------------------------------------------------------- enrich

def prices_with_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir)
    return enrich.prices_with_latest_status(
        decode.decode_prices(log), status.latest_product_status(decode.decode_statuses(log))
    )


def enrich_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir)
    return enrich.enrich_prices(
        decode.decode_prices(log), status.latest_product_status(decode.decode_statuses(log))
    )


def enrich_as_of_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.enriched_as_of_cycle(_log(spark, tables_dir))


def dropped_trades_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir)
    return enrich.dropped_trades_by_reason(market.trades(log), market.status_rows(log))


def enriched_trades_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.enriched_trades_backfill(_log(spark, tables_dir), _cycles(spark, tables_dir))


# ---------------------------------------------------------------- summary

def cycle_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clk.cycle_clock(_log(spark, tables_dir), _cycles(spark, tables_dir))


def currency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.currency_summary(market.enriched_as_of_cycle(_log(spark, tables_dir)))


def touched_currencies_per_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.touched_currencies(market.enriched_as_of_cycle(_log(spark, tables_dir)))


def window_summary_at(spark: SparkSession, tables_dir: str,
                      now: datetime = datetime(2026, 3, 9, tzinfo=timezone.utc),
                      window: timedelta = timedelta(days=7)) -> DataFrame:
    return summary.window_summary_at(market.enriched_as_of_cycle(_log(spark, tables_dir)), now, window)


def summary_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.summary_backfill(_log(spark, tables_dir), _cycles(spark, tables_dir))


def currency_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.summary_backfill(_log(spark, tables_dir), _cycles(spark, tables_dir), approx_rsd=0.01)


def summary_at_cycle(spark: SparkSession, tables_dir: str, cycle_id=None) -> DataFrame:
    return market.summary_at_cycle(_log(spark, tables_dir), _cycles(spark, tables_dir), cycle_id)


def retained_history_at_cycle(spark: SparkSession, tables_dir: str, cycle_id=None) -> DataFrame:
    return market.retained_history_at_cycle(_log(spark, tables_dir), _cycles(spark, tables_dir), cycle_id)


def history_expiry_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.history_expiry_schedule(_log(spark, tables_dir), _cycles(spark, tables_dir))


def late_trades_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.late_trades_audit(_log(spark, tables_dir), _cycles(spark, tables_dir))


def stale_currency_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.stale_currency_summaries(_log(spark, tables_dir), _cycles(spark, tables_dir))


def summary_ndjson_export(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write every emitted summary as a line of JSON, one folder per cycle, and return the lines written.

    Without ``folder``, they go to a new one under the session's checkpoint folder.
    """
    folder = folder or f"{checkpoint_dir(spark)}/summaries-{uuid.uuid4().hex}"
    summary.write_ndjson_by_cycle(summary.ndjson_lines(summary_backfill(spark, tables_dir)), folder)
    return summary.read_ndjson_by_cycle(spark, folder)


def summary_upsert_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.upsert_latest(summary_backfill(spark, tables_dir))


def summary_restart_replay(spark: SparkSession, tables_dir: str, restart_cycle=None) -> DataFrame:
    return market.summary_restart_replay(_log(spark, tables_dir), _cycles(spark, tables_dir), restart_cycle)


# ------------------------------------------------------------- transforms

def table_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment as a user function from two tables to the enriched-trade schema."""
    log = _log(spark, tables_dir)
    prices = decode.decode_prices(log)
    latest = status.latest_product_status(decode.decode_statuses(log))
    return transforms.table_transform(enrich.enrich_prices, schemas.ENHANCED_PRICE, prices, latest)


def series_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct quote currencies the as-of enriched trades touch, as one typed column."""
    enriched = market.enriched_as_of_cycle(_log(spark, tables_dir))
    touched = enriched.where(F.col("quote_currency").isNotNull())
    return transforms.series_transform(touched, lambda d: d["quote_currency"], T.StringType(), "quote_currency").distinct()


# ------------------------------------------------------------------- feed

def _frames(spark, d):
    return tables.read_feed_frames(spark, d)


def frame_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.frame_routes(_frames(spark, tables_dir))


def control_frame_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.control_frame_events(_frames(spark, tables_dir))


def status_products_exploded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.status_products_exploded(_frames(spark, tables_dir))


def product_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.product_universe(_frames(spark, tables_dir))


def subscription_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.subscription_changes(_frames(spark, tables_dir))


def frame_without_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.frame_without_type(_frames(spark, tables_dir))


def price_publish_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.price_publish_records(_frames(spark, tables_dir))


def status_publish_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.status_publish_records(_frames(spark, tables_dir))


def feed_to_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_to_topics(_frames(spark, tables_dir))


def publish_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the feed's publishing stream over the captured frames and return the messages it wrote to the topic log."""
    work = f"{checkpoint_dir(spark)}/feed-{uuid.uuid4().hex}"
    job = feed_stream.FeedStream(f"{work}/job", f"{work}/log")
    run_to_end(job.start(tables.follow_feed_frames(spark, tables_dir), f"{work}/checkpoint"))
    return job.messages(spark).select(
        "connection_id", "seq", "pos", "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def feed_to_summary(spark: SparkSession, tables_dir: str, cycle: timedelta = timedelta(seconds=1)) -> DataFrame:
    """Currency summaries straight from captured frames, one cycle per span of ``cycle`` in which messages arrived."""
    log_dir = f"{checkpoint_dir(spark)}/feed-log-{uuid.uuid4().hex}"
    messages = market.cycles_by_time(feed_stream.published_messages(_frames(spark, tables_dir), 0), cycle)
    cycle_log.append_cycles(messages, log_dir, "frames")
    log = cycle_log.read_sets(spark, cycle_log.announced(spark, log_dir))
    return market.summaries_by_time(log, cycle)
