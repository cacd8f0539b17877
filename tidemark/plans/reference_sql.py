"""Reference SQL (DuckDB dialect) stating what the market jobs return.

Each constant is one self-contained query over views named after the
stored tables (``topic_log``, ``poll_cycles``, ``feed_frames``,
``price_lines``).  They restate the rules of the Spark jobs by brute force
(an ``ASOF`` join for the as-of status, a range join for retained
history), so the tests can compare the two row for row on small tables.
They are test oracles, not the production path.
"""

from __future__ import annotations

# Decimal, integer, boolean and text members of the two message kinds, in
# record order.
PRICE_FIELDS = [
    ("sequence", "int"), ("product_id", "str"), ("open_24h", "dec"), ("low_24h", "dec"),
    ("high_24h", "dec"), ("volume_24h", "dec"), ("volume_30d", "dec"), ("best_bid", "dec"),
    ("best_bid_size", "dec"), ("best_ask", "dec"), ("best_ask_size", "dec"), ("side", "str"),
    ("price", "dec"), ("time", "time"), ("trade_id", "int"), ("last_size", "dec"),
]
STATUS_FIELDS = [
    ("id", "str"), ("base_currency", "str"), ("quote_currency", "str"), ("base_increment", "dec"),
    ("quote_increment", "dec"), ("display_name", "str"), ("status", "str"), ("status_message", "str"),
    ("min_market_funds", "dec"), ("post_only", "bool"), ("limit_only", "bool"), ("cancel_only", "bool"),
    ("fx_stablecoin", "bool"), ("type", "str"), ("margin_enabled", "bool"), ("auction_mode", "bool"),
    ("max_slippage_percentage", "dec"),
]

ISO_INSTANT = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})"


def _kind(name: str) -> str:
    return f"json_type(txt, '$.\"{name}\"')"


def _text(name: str) -> str:
    return f"json_extract_string(txt, '$.\"{name}\"')"


def _value(name: str, kind: str) -> str:
    k, s = _kind(name), _text(name)
    if kind == "dec":
        return (
            f"CASE WHEN {k} = 'VARCHAR' THEN TRY_CAST(NULLIF({s}, '') AS DOUBLE) "
            f"WHEN {k} IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST({s} AS DOUBLE) END"
        )
    if kind == "int":
        return f"TRY_CAST({s} AS BIGINT)"
    if kind == "bool":
        return f"TRY_CAST({s} AS BOOLEAN)"
    if kind == "time":
        cut = f"regexp_replace({s}, '(\\.\\d{{6}})\\d+', '\\1')"
        return f"CASE WHEN regexp_full_match({s}, '{ISO_INSTANT}') THEN TRY_CAST({cut} AS TIMESTAMPTZ) END"
    return s


def _bad_number(fields) -> str:
    parts = []
    for name, kind in fields:
        if kind != "dec":
            continue
        k, s = _kind(name), _text(name)
        parts.append(
            f"({k} = 'VARCHAR' AND {s} <> '' AND (TRY_CAST({s} AS DOUBLE) IS NULL OR {s} <> trim({s})))"
            f" OR {k} IN ('BOOLEAN', 'OBJECT', 'ARRAY')"
        )
    return " OR ".join(f"coalesce({p}, false)" for p in parts) if parts else "false"


def _bad_time(fields) -> str:
    parts = []
    for name, kind in fields:
        if kind != "time":
            continue
        k = _kind(name)
        parts.append(f"coalesce({k} <> 'NULL' AND ({_value(name, kind)}) IS NULL, false)")
    return " OR ".join(parts) if parts else "false"


def _decoded_cte(cte: str, topic: str, fields) -> str:
    """CTE ``cte`` with every non-null message of ``topic``: position, fields, reason."""
    cols = ",\n    ".join(
        f"CASE WHEN is_obj THEN {_value(n, k)} END AS \"{n}\"" for n, k in fields
    )
    return f"""{cte}_raw AS (
  SELECT partition, "offset", cycle_id, value, try(decode(value)) AS txt
  FROM topic_log WHERE topic = '{topic}' AND value IS NOT NULL
),
{cte}_obj AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_obj
  FROM {cte}_raw
),
{cte} AS (
  SELECT partition, "offset", cycle_id, value,
    {cols},
    CASE WHEN txt IS NULL THEN 'invalid_utf8'
         WHEN NOT is_obj THEN 'not_json'
         WHEN {_bad_number(fields)} THEN 'bad_number'
         WHEN {_bad_time(fields)} THEN 'bad_time' END AS reason
  FROM {cte}_obj
)"""


PRICE_DECODED_CTE = _decoded_cte("price_decoded", "price", PRICE_FIELDS)
STATUS_DECODED_CTE = _decoded_cte("status_decoded", "status", STATUS_FIELDS)

_PRICE_COLS = ", ".join(f'"{n}"' for n, _ in PRICE_FIELDS)
_STATUS_COLS = ", ".join(f'"{n}"' for n, _ in STATUS_FIELDS)

# Trades, status rows, the as-of-cycle enrichment and the cycle clock.
ENRICHED_CTES = f"""{PRICE_DECODED_CTE},
{STATUS_DECODED_CTE},
trades AS (
  SELECT partition, "offset", cycle_id, product_id, "time", price, last_size
  FROM price_decoded WHERE reason IS NULL
),
status_rows AS (
  SELECT id, cycle_id, "offset", partition, quote_currency, max_slippage_percentage
  FROM status_decoded WHERE reason IS NULL AND id IS NOT NULL
),
status_cycle_last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, cycle_id ORDER BY "offset" DESC, partition DESC) AS rn
    FROM status_rows
  ) WHERE rn = 1
),
trades_asof AS (
  SELECT t.*, s.id AS status_id, s.quote_currency, s.max_slippage_percentage
  FROM trades t ASOF LEFT JOIN status_cycle_last s
    ON t.product_id = s.id AND t.cycle_id >= s.cycle_id
),
enriched AS (
  SELECT cycle_id, partition, "offset", product_id, "time", price, last_size, quote_currency
  FROM trades_asof WHERE max_slippage_percentage >= 0.02
),
present AS (SELECT cycle_id, count(*) AS messages FROM topic_log GROUP BY cycle_id),
clock AS (
  SELECT p.cycle_id, c.polled_at,
    max(c.polled_at) OVER (ORDER BY p.cycle_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS now,
    p.messages, c.live
  FROM present p LEFT JOIN poll_cycles c USING (cycle_id)
)"""

# Per-cycle summaries the streaming summary job emits (touched currencies
# of live cycles, recomputed over the retained 60 minutes).
SUMMARY_CTES = f"""{ENRICHED_CTES},
touched AS (
  SELECT DISTINCT cycle_id, quote_currency FROM enriched WHERE quote_currency IS NOT NULL
),
emitted AS (
  SELECT m.cycle_id, m.quote_currency,
    coalesce(sum(e.last_size), 0.0) AS volume, count(*) AS trades,
    count(DISTINCT e.product_id) AS unique_product_id,
    min(e."time") AS first_trade_at, max(e."time") AS last_trade_at
  FROM touched m
  JOIN clock k ON k.cycle_id = m.cycle_id AND k.live
  JOIN enriched e ON e.quote_currency = m.quote_currency AND e.cycle_id <= m.cycle_id
    AND e."time" > k.now - INTERVAL 60 MINUTE
  GROUP BY m.cycle_id, m.quote_currency
),
last_cycle AS (SELECT max(cycle_id) AS c FROM present),
final_history AS (
  SELECT e.* FROM enriched e, last_cycle l, clock k
  WHERE k.cycle_id = l.c AND e.cycle_id <= l.c AND e."time" > k.now - INTERVAL 60 MINUTE
)"""

TOPIC_FILTER_SQL = """
SELECT key, value, topic, partition, "offset", "timestamp", cycle_id FROM topic_log WHERE topic = 'price'
"""

START_EARLIEST_SCAN_SQL = """
SELECT key, value, topic, partition, "offset", "timestamp" FROM topic_log WHERE topic = 'status'
"""

START_LATEST_SCAN_SQL = """
WITH msgs AS (SELECT key, value, topic, partition, "offset", "timestamp" FROM topic_log WHERE topic = 'price'),
ends AS (
  SELECT partition, max("offset") + 1 AS end_offset FROM msgs
  WHERE "timestamp" <= TIMESTAMPTZ '2026-03-02 06:00:00+00' GROUP BY partition
)
SELECT m.* FROM msgs m LEFT JOIN ends e USING (partition) WHERE m."offset" >= coalesce(e.end_offset, 0)
"""

START_RELATIVE_TIME_SCAN_SQL = """
WITH msgs AS (SELECT key, value, topic, partition, "offset", "timestamp" FROM topic_log WHERE topic = 'price'),
firsts AS (
  SELECT partition, min("offset") AS first_offset FROM msgs
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-02 05:00:00+00' GROUP BY partition
)
SELECT m.* FROM msgs m JOIN firsts f USING (partition) WHERE m."offset" >= f.first_offset
"""

PAYLOAD_TEXT_SQL = """
SELECT topic, partition, "offset",
  CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) IS NOT NULL END AS valid_utf8,
  try(decode(value)) AS text
FROM topic_log
"""

DECODE_PRICE_TOPIC_SQL = f"""
WITH {PRICE_DECODED_CTE}
SELECT partition, "offset", cycle_id, {_PRICE_COLS} FROM price_decoded WHERE reason IS NULL
"""

DECODE_STATUS_TOPIC_SQL = f"""
WITH {STATUS_DECODED_CTE}
SELECT partition, "offset", cycle_id, {_STATUS_COLS} FROM status_decoded WHERE reason IS NULL
"""

MESSAGE_REJECTS_SQL = f"""
WITH {PRICE_DECODED_CTE},
{STATUS_DECODED_CTE}
SELECT 'price' AS topic, partition, "offset", reason, value FROM price_decoded WHERE reason IS NOT NULL
UNION ALL
SELECT 'status' AS topic, partition, "offset", reason, value FROM status_decoded WHERE reason IS NOT NULL
"""

TOPIC_DEMUX_SQL = f"""
WITH {PRICE_DECODED_CTE},
{STATUS_DECODED_CTE}
SELECT 'price' AS topic, partition, "offset", cycle_id, product_id, "time", price, last_size,
  NULL::VARCHAR AS id, NULL::VARCHAR AS quote_currency, NULL::DOUBLE AS max_slippage_percentage
FROM price_decoded WHERE reason IS NULL
UNION ALL
SELECT 'status', partition, "offset", cycle_id, NULL, NULL, NULL, NULL, id, quote_currency, max_slippage_percentage
FROM status_decoded WHERE reason IS NULL
"""

DUPLICATE_PRICE_MESSAGES_SQL = """
SELECT key, value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset,
  count(DISTINCT partition) AS partitions
FROM topic_log WHERE topic = 'price' AND value IS NOT NULL
GROUP BY key, value HAVING count(*) >= 2
"""

LATEST_PRODUCT_STATUS_SQL = f"""
WITH {STATUS_DECODED_CTE}
SELECT id, cycle_id, "offset", {", ".join(f'"{n}"' for n, _ in STATUS_FIELDS if n != "id")}
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY cycle_id DESC, "offset" DESC, partition DESC) AS rn
  FROM status_decoded WHERE reason IS NULL AND id IS NOT NULL
) WHERE rn = 1
"""

MARKET_BOARD_SQL = f"""
WITH {PRICE_DECODED_CTE},
latest AS ({LATEST_PRODUCT_STATUS_SQL}),
last_trades AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY cycle_id DESC, "offset" DESC, partition DESC) AS rn
  FROM price_decoded WHERE reason IS NULL AND product_id IS NOT NULL
)
SELECT t.product_id, t.price, t.last_size, t."time", t.side, t.best_bid, t.best_ask, t.open_24h,
  l.quote_currency, l.status, l.max_slippage_percentage
FROM last_trades t LEFT JOIN latest l ON t.product_id = l.id
WHERE t.rn = 1
"""

STATUS_UPDATES_PER_CYCLE_SQL = f"""
WITH {STATUS_DECODED_CTE}
SELECT cycle_id, id, quote_currency, status, max_slippage_percentage, "offset"
FROM (
  SELECT *, row_number() OVER (PARTITION BY id, cycle_id ORDER BY "offset" DESC, partition DESC) AS rn
  FROM status_decoded WHERE reason IS NULL AND id IS NOT NULL
) WHERE rn = 1
"""

STATUS_CHANGE_LOG_SQL = f"""
WITH {STATUS_DECODED_CTE},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY cycle_id, "offset", partition) AS rn
  FROM status_decoded WHERE reason IS NULL AND id IS NOT NULL
)
SELECT c.id, c.cycle_id, c."offset", c.status, c.max_slippage_percentage,
  p.status AS previous_status, p.max_slippage_percentage AS previous_max_slippage_percentage
FROM ordered c LEFT JOIN ordered p ON p.id = c.id AND p.rn = c.rn - 1
WHERE p.id IS NULL OR {" OR ".join(f'c."{n}" IS DISTINCT FROM p."{n}"' for n, _ in STATUS_FIELDS)}
"""

SLIPPAGE_ELIGIBLE_PRODUCTS_SQL = f"""
WITH latest AS ({LATEST_PRODUCT_STATUS_SQL})
SELECT id, quote_currency, max_slippage_percentage FROM latest WHERE max_slippage_percentage >= 0.02
"""

PRICES_WITH_LATEST_STATUS_SQL = f"""
WITH {PRICE_DECODED_CTE},
latest AS ({LATEST_PRODUCT_STATUS_SQL})
SELECT p.partition, p."offset", p.product_id, p."time", p.price, p.last_size, l.quote_currency, l.max_slippage_percentage
FROM price_decoded p LEFT JOIN latest l ON p.product_id = l.id
WHERE p.reason IS NULL
"""

ENRICH_PRICES_SQL = f"""
WITH joined AS ({PRICES_WITH_LATEST_STATUS_SQL})
SELECT partition, "offset", product_id, "time", price, last_size, quote_currency
FROM joined WHERE max_slippage_percentage >= 0.02
"""

ENRICH_AS_OF_CYCLE_SQL = f"""
WITH {ENRICHED_CTES}
SELECT cycle_id, partition, "offset", product_id, "time", price, last_size, quote_currency FROM enriched
"""

DROPPED_TRADES_BY_REASON_SQL = f"""
WITH {ENRICHED_CTES}
SELECT reason, count(*) AS trades FROM (
  SELECT CASE WHEN status_id IS NULL THEN 'no_status'
              WHEN max_slippage_percentage IS NULL THEN 'blank_slippage'
              WHEN NOT (max_slippage_percentage >= 0.02) THEN 'below_threshold' END AS reason
  FROM trades_asof
) WHERE reason IS NOT NULL GROUP BY reason
"""

ENRICHED_TRADES_BACKFILL_SQL = f"""
WITH {ENRICHED_CTES}
SELECT e.cycle_id, e.partition, e."offset", e.product_id, e."time", e.price, e.last_size, e.quote_currency
FROM enriched e JOIN poll_cycles c ON c.cycle_id = e.cycle_id WHERE c.live
"""

CYCLE_CLOCK_SQL = f"""
WITH {ENRICHED_CTES}
SELECT cycle_id, polled_at, now, messages, live FROM clock
"""

CURRENCY_SUMMARY_SQL = f"""
WITH {ENRICHED_CTES}
SELECT quote_currency, coalesce(sum(last_size), 0.0) AS volume, count(product_id) AS trades,
  count(DISTINCT coalesce(product_id, chr(0) || 'null')) AS unique_product_id,
  min("time") AS first_trade_at, max("time") AS last_trade_at
FROM enriched GROUP BY quote_currency
"""

TOUCHED_CURRENCIES_PER_CYCLE_SQL = f"""
WITH {ENRICHED_CTES}
SELECT cycle_id, quote_currency, count(*) AS trades FROM enriched
WHERE quote_currency IS NOT NULL GROUP BY cycle_id, quote_currency
"""

WINDOW_SUMMARY_AT_SQL = f"""
WITH {ENRICHED_CTES}
SELECT quote_currency, coalesce(sum(last_size), 0.0) AS volume, count(*) AS trades,
  count(DISTINCT product_id) AS unique_product_id, min("time") AS first_trade_at, max("time") AS last_trade_at
FROM enriched WHERE "time" > TIMESTAMPTZ '2026-03-02 00:00:00+00'
GROUP BY quote_currency
"""

SUMMARY_BACKFILL_SQL = f"""
WITH {SUMMARY_CTES}
SELECT cycle_id, quote_currency, volume, trades, unique_product_id, first_trade_at, last_trade_at FROM emitted
"""

SUMMARY_AT_CYCLE_SQL = f"""
WITH {SUMMARY_CTES}
SELECT e.quote_currency, coalesce(sum(e.last_size), 0.0) AS volume, count(*) AS trades,
  count(DISTINCT e.product_id) AS unique_product_id, min(e."time") AS first_trade_at, max(e."time") AS last_trade_at
FROM final_history e, last_cycle l
WHERE e.quote_currency IN (SELECT quote_currency FROM touched WHERE cycle_id = l.c)
GROUP BY e.quote_currency
"""

RETAINED_HISTORY_AT_CYCLE_SQL = f"""
WITH {SUMMARY_CTES}
SELECT cycle_id, partition, "offset", product_id, "time", price, last_size, quote_currency FROM final_history
"""

HISTORY_EXPIRY_SCHEDULE_SQL = f"""
WITH {ENRICHED_CTES}
SELECT k.cycle_id, count(e."time") AS retained_rows, min(e."time") + INTERVAL 60 MINUTE AS next_expiry
FROM clock k LEFT JOIN enriched e ON e.cycle_id <= k.cycle_id AND e."time" > k.now - INTERVAL 60 MINUTE
GROUP BY k.cycle_id
"""

LATE_TRADES_AUDIT_SQL = f"""
WITH {SUMMARY_CTES}
SELECT e.cycle_id, e.partition, e."offset", e.product_id, e."time", e.quote_currency,
  (s.cycle_id IS NOT NULL) AS emitted
FROM enriched e JOIN clock k ON k.cycle_id = e.cycle_id
LEFT JOIN emitted s ON s.cycle_id = e.cycle_id AND s.quote_currency = e.quote_currency
WHERE e."time" <= k.now - INTERVAL 60 MINUTE
"""

SUMMARY_UPSERT_TABLE_SQL = f"""
WITH {SUMMARY_CTES}
SELECT quote_currency, cycle_id AS last_cycle_id, volume, trades, unique_product_id, first_trade_at, last_trade_at
FROM (SELECT *, row_number() OVER (PARTITION BY quote_currency ORDER BY cycle_id DESC) AS rn FROM emitted)
WHERE rn = 1
"""

STALE_CURRENCY_SUMMARIES_SQL = f"""
WITH {SUMMARY_CTES},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY quote_currency ORDER BY cycle_id DESC) AS rn FROM emitted)
  WHERE rn = 1
),
retained AS (SELECT quote_currency, count(*) AS n FROM final_history GROUP BY quote_currency)
SELECT l.quote_currency, l.cycle_id AS last_cycle_id, l.trades AS emitted_trades,
  coalesce(r.n, 0) AS retained_trades
FROM latest l LEFT JOIN retained r USING (quote_currency)
WHERE l.trades <> coalesce(r.n, 0)
"""
