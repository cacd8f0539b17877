"""Reference SQL (DuckDB dialect) for the feed-side jobs over ``feed_frames``.

JSON text columns (frame bodies, products, requests) are meant to be
compared as parsed JSON, not as text: member order and spacing differ
between engines.
"""

from __future__ import annotations

FRAMES_CTE = """frames AS (
  SELECT connection_id, seq, received_at, payload,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN true ELSE false END AS is_obj
  FROM feed_frames
),
typed AS (
  SELECT *, CASE WHEN is_obj AND json_type(payload, '$.type') = 'VARCHAR'
                 THEN json_extract_string(payload, '$.type') END AS frame_type
  FROM frames
),
routed AS (
  SELECT *, CASE WHEN frame_type IN ('ticker', 'status', 'subscriptions', 'error', 'heartbeat')
                 THEN frame_type ELSE 'unknown' END AS route
  FROM typed
),
products AS (
  SELECT connection_id, seq, CAST(json_extract(payload, '$.products') AS JSON[]) AS arr
  FROM routed WHERE route = 'status' AND json_type(payload, '$.products') = 'ARRAY'
),
exploded AS (
  SELECT connection_id, seq, CAST(i - 1 AS INTEGER) AS pos, arr[i] AS el
  FROM products, LATERAL (SELECT unnest(generate_series(1, len(arr))) AS i)
)"""

FRAME_ROUTES_SQL = f"""
WITH {FRAMES_CTE}
SELECT connection_id, seq, route, frame_type, route IN ('ticker', 'status') AS published FROM routed
"""

CONTROL_FRAME_EVENTS_SQL = f"""
WITH {FRAMES_CTE}
SELECT connection_id, seq, received_at, route, frame_type,
  CASE route WHEN 'subscriptions' THEN 'INFO' WHEN 'heartbeat' THEN 'DEBUG' ELSE 'ERROR' END AS severity,
  payload
FROM routed WHERE route NOT IN ('ticker', 'status')
"""

STATUS_PRODUCTS_EXPLODED_SQL = f"""
WITH {FRAMES_CTE}
SELECT connection_id, seq, pos, json_extract_string(el, '$.id') AS id, CAST(el AS VARCHAR) AS product
FROM exploded
"""

PRODUCT_UNIVERSE_SQL = f"""
WITH {FRAMES_CTE},
ids AS (
  SELECT connection_id, seq, list_sort(list_filter(
    list_transform(arr, lambda x: json_extract_string(x, '$.id')), lambda x: x IS NOT NULL AND x <> '')) AS product_ids
  FROM products
)
SELECT connection_id, seq, coalesce(product_ids, []::VARCHAR[]) AS product_ids FROM ids
"""

SUBSCRIPTION_CHANGES_SQL = f"""
WITH universe AS ({PRODUCT_UNIVERSE_SQL}),
prev AS (
  SELECT *, coalesce(lag(product_ids) OVER (PARTITION BY connection_id ORDER BY seq), []::VARCHAR[]) AS before
  FROM universe
)
SELECT connection_id, seq, product_ids,
  json_object('type', 'subscribe', 'product_ids', product_ids, 'channels', ['ticker', 'heartbeat'])::VARCHAR AS request
FROM prev WHERE product_ids IS DISTINCT FROM before
"""

FRAME_WITHOUT_TYPE_SQL = f"""
WITH {FRAMES_CTE}
SELECT connection_id, seq,
  CAST(json_merge_patch(payload, '{{"type": null}}') AS VARCHAR) AS body
FROM routed WHERE route = 'ticker'
"""

PRICE_PUBLISH_RECORDS_SQL = f"""
WITH {FRAMES_CTE}
SELECT connection_id, seq, 'price' AS topic,
  CASE WHEN json_type(payload, '$.product_id') = 'VARCHAR' THEN json_extract_string(payload, '$.product_id') END AS key,
  CAST(json_merge_patch(payload, '{{"type": null}}') AS VARCHAR) AS value
FROM routed WHERE route = 'ticker'
"""

STATUS_PUBLISH_RECORDS_SQL = f"""
WITH {FRAMES_CTE}
SELECT connection_id, seq, pos, 'status' AS topic, json_extract_string(el, '$.id') AS key,
  CAST(el AS VARCHAR) AS value
FROM exploded
"""

FEED_TO_TOPICS_SQL = f"""
WITH {FRAMES_CTE}
SELECT connection_id, seq, 0 AS pos, 'price' AS topic,
  CASE WHEN json_type(payload, '$.product_id') = 'VARCHAR' THEN json_extract_string(payload, '$.product_id') END AS key,
  CAST(json_merge_patch(payload, '{{"type": null}}') AS VARCHAR) AS value
FROM routed WHERE route = 'ticker'
UNION ALL
SELECT connection_id, seq, pos, 'status', json_extract_string(el, '$.id'), CAST(el AS VARCHAR) FROM exploded
"""
