-- Products left in the cart, neither removed nor bought. (DuckDB; landed tables as views)
WITH a AS (
  SELECT *, timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts, CASE WHEN contains(referrer, 'google') OR contains(referrer, 'bing') THEN 'organic_search'
      WHEN contains(referrer, 'facebook') OR contains(referrer, 'instagram') OR contains(referrer, 'youtube') THEN 'social'
      WHEN referrer = 'email_campaign' THEN 'email' WHEN referrer IS NULL THEN 'direct' ELSE 'referral' END AS channel FROM activity_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1), p AS (
  SELECT *, timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts, CAST(round(CAST(order_total AS DECIMAL(24,6)), 2) AS DECIMAL(12,2)) AS total FROM purchase_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1),
k AS (SELECT user_id, product_id, arg_max({'k': event_type, 't': ts, 's': session_id}, (ts, event_id)) AS l FROM a
  WHERE event_type IN ('add_to_cart', 'remove_from_cart') AND user_id IS NOT NULL AND product_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY user_id, product_id),
b AS (SELECT user_id, i.product_id AS product_id, max(ts) AS t
  FROM (SELECT user_id, ts, unnest(items) AS i FROM p WHERE payment.status = 'success') GROUP BY ALL),
d AS (SELECT line.product_id AS product_id, arg_max({'n': line.product_name, 'p': line.price},
    (ts IS NOT NULL AND event_id IS NOT NULL, ts, event_id, line_no, -kafka_partition, -kafka_offset)) AS d
  FROM (SELECT event_id, kafka_partition, kafka_offset, timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts, unnest(items) AS line,
      generate_subscripts(items, 1) AS line_no FROM purchase_events) WHERE line.product_id IS NOT NULL GROUP BY ALL)
SELECT k.user_id, k.product_id, l.t AS added_at, l.s AS session_id, d.n AS product_name,
  CAST(round(CAST(d.p AS DECIMAL(24,6)), 2) AS DECIMAL(10,2)) AS base_price
FROM k LEFT JOIN b ON b.user_id = k.user_id AND b.product_id = k.product_id LEFT JOIN d ON d.product_id = k.product_id
WHERE l.k = 'add_to_cart' AND (b.t IS NULL OR b.t < l.t)
