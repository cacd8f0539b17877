"""Reference SQL (DuckDB dialect) for start positions and the live gate, as test oracles."""

from __future__ import annotations

START = "TIMESTAMPTZ '2026-03-02 06:00:00+00'"
WARM_START = "TIMESTAMPTZ '2026-03-02 05:00:00+00'"

_ENDS = f"""
ends AS (
  SELECT topic, partition, coalesce(max("offset") FILTER (WHERE "timestamp" <= {START}) + 1, 0) AS end_offset,
    min("offset") AS first_offset, max("offset") + 1 AS past_last,
    min("offset") FILTER (WHERE "timestamp" >= {WARM_START}) AS warm_offset
  FROM topic_log WHERE topic IN ('price', 'status') GROUP BY topic, partition
)
"""

CONSUMER_START_POSITIONS_SQL = f"""
WITH {_ENDS},
policies(job, topic, policy) AS (
  VALUES ('simple', 'status', 'earliest'), ('complex', 'status', 'earliest'), ('simple', 'price', 'latest'), ('complex', 'price', 'relative')
)
SELECT job, topic, partition, policy,
  CASE policy WHEN 'earliest' THEN first_offset WHEN 'latest' THEN end_offset ELSE coalesce(warm_offset, past_last) END AS start_offset, end_offset
FROM policies JOIN ends USING (topic)
"""

LIVE_GATE_BY_OFFSETS_SQL = f"""
WITH {_ENDS},
backlog AS (SELECT cycle_id FROM topic_log JOIN ends USING (topic, partition) WHERE "offset" < end_offset),
cycles AS (SELECT DISTINCT cycle_id FROM topic_log),
counted AS (SELECT cycle_id, (SELECT count(*) FROM backlog b WHERE b.cycle_id > c.cycle_id) AS remaining FROM cycles c)
SELECT cycle_id, remaining, remaining = 0 AS live FROM counted
"""
