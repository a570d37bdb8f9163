-- Each paid order with the buyer's latest visit through a channel other than direct. (DuckDB; landed tables as views)
WITH a AS (
  SELECT *, timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts, CASE WHEN contains(referrer, 'google') OR contains(referrer, 'bing') THEN 'organic_search'
      WHEN contains(referrer, 'facebook') OR contains(referrer, 'instagram') OR contains(referrer, 'youtube') THEN 'social'
      WHEN referrer = 'email_campaign' THEN 'email' WHEN referrer IS NULL THEN 'direct' ELSE 'referral' END AS channel FROM activity_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1), p AS (
  SELECT *, timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts, CAST(round(CAST(order_total AS DECIMAL(24,6)), 2) AS DECIMAL(12,2)) AS total FROM purchase_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1),
o AS (SELECT event_id, order_id, user_id, ts, total FROM p WHERE payment.status = 'success'),
t AS (SELECT o.event_id, max({'t': a.ts, 'e': a.event_id, 'c': a.channel, 's': a.session_id}) AS m
  FROM o JOIN a ON o.user_id = a.user_id AND a.ts <= o.ts AND a.channel <> 'direct' GROUP BY o.event_id)
SELECT event_id, order_id, user_id, ts AS order_ts, total AS order_total,
  CASE WHEN user_id IS NOT NULL AND ts IS NOT NULL THEN coalesce(m.c, 'direct') END AS channel,
  m.t AS touch_ts, m.s AS touch_session_id
FROM o LEFT JOIN t USING (event_id)
