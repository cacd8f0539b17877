"""Each feed-side job equals its reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from tidemark import jobs
from tidemark.plans import feed_reference_sql as ref

from compare import assert_same, duck

CASES = {
    "frame_routes": (jobs.frame_routes, ref.FRAME_ROUTES_SQL, ()),
    "control_frame_events": (jobs.control_frame_events, ref.CONTROL_FRAME_EVENTS_SQL, ()),
    "status_products_exploded": (jobs.status_products_exploded, ref.STATUS_PRODUCTS_EXPLODED_SQL, ("product",)),
    "product_universe": (jobs.product_universe, ref.PRODUCT_UNIVERSE_SQL, ()),
    "subscription_changes": (jobs.subscription_changes, ref.SUBSCRIPTION_CHANGES_SQL, ("request",)),
    "frame_without_type": (jobs.frame_without_type, ref.FRAME_WITHOUT_TYPE_SQL, ("body",)),
    "price_publish_records": (jobs.price_publish_records, ref.PRICE_PUBLISH_RECORDS_SQL, ("value",)),
    "status_publish_records": (jobs.status_publish_records, ref.STATUS_PUBLISH_RECORDS_SQL, ("value",)),
    "feed_to_topics": (jobs.feed_to_topics, ref.FEED_TO_TOPICS_SQL, ("value",)),
}


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_feed_job_matches_reference(spark, small_dir, odd_dir, name, tables):
    folder = small_dir if tables == "small" else odd_dir
    job, sql, json_cols = CASES[name]
    assert_same(job(spark, folder), duck(folder), sql, json_cols)
