-- One row per session with activity. (DuckDB; landed tables as views)
WITH a AS (
  SELECT *, timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts, CASE WHEN contains(referrer, 'google') OR contains(referrer, 'bing') THEN 'organic_search'
      WHEN contains(referrer, 'facebook') OR contains(referrer, 'instagram') OR contains(referrer, 'youtube') THEN 'social'
      WHEN referrer = 'email_campaign' THEN 'email' WHEN referrer IS NULL THEN 'direct' ELSE 'referral' END AS channel FROM activity_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1), p AS (
  SELECT *, timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts, CAST(round(CAST(order_total AS DECIMAL(24,6)), 2) AS DECIMAL(12,2)) AS total FROM purchase_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1),
s AS (SELECT session_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
    arg_min({'c': channel, 'p': page_url}, (ts, event_id)) AS e,
    list({'t': ts, 'k': event_type}) AS l FROM a WHERE session_id IS NOT NULL AND ts IS NOT NULL GROUP BY session_id),
t1 AS (SELECT *, list_min([x.t FOR x IN l IF x.k = 'page_view']) AS a1 FROM s),
t2 AS (SELECT *, list_min([x.t FOR x IN l IF x.k = 'product_view' AND x.t >= a1]) AS a2 FROM t1),
t3 AS (SELECT *, list_min([x.t FOR x IN l IF x.k = 'add_to_cart' AND x.t >= a2]) AS a3 FROM t2),
t4 AS (SELECT *, list_min([x.t FOR x IN l IF x.k = 'checkout_start' AND x.t >= a3]) AS a4 FROM t3),
o AS (SELECT session_id, count(*) AS orders, sum(total) AS revenue FROM p WHERE payment.status = 'success' GROUP BY session_id)
SELECT session_id, started_at, ended_at, events, e.c AS entry_channel, e.p AS landing_page,
  CASE WHEN a1 IS NULL THEN 0 WHEN a2 IS NULL THEN 1 WHEN a3 IS NULL THEN 2 WHEN a4 IS NULL THEN 3 ELSE 4 END AS furthest_step,
  coalesce(orders, 0) AS orders, revenue
FROM t4 LEFT JOIN o USING (session_id)
