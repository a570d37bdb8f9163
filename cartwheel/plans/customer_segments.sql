-- Paid orders of 30 days by the buyer's current segment. (DuckDB; landed tables as views; as_of 2026-11-30)
WITH d AS (SELECT user_id, arg_max({'s': user_segment, 'a': account_age_days, 'c': country_code, 'y': city},
    (event_ts IS NOT NULL AND event_id IS NOT NULL, event_ts, event_id)) AS u
  FROM (SELECT * EXCLUDE ("timestamp", device, geo, ts), ts AS event_ts,
    CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
    CAST(hour(ts) AS INTEGER) AS hour, CAST(ts AS DATE) AS date,
    CASE WHEN contains(referrer, 'google') OR contains(referrer, 'bing') THEN 'organic_search'
      WHEN contains(referrer, 'facebook') OR contains(referrer, 'instagram') OR contains(referrer, 'youtube') THEN 'social'
      WHEN referrer = 'email_campaign' THEN 'email'
      WHEN referrer IS NULL THEN 'direct' ELSE 'referral' END AS channel,
    (session_duration_sec > 300 AND page_views_in_session > 5 AND NOT is_bounce) AS is_high_value_session,
    device.device_type AS device_type, device.os AS os, device.browser AS browser,
    geo.country AS country, geo.country_code AS country_code, geo.city AS city
  FROM (SELECT *, timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
      THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts FROM activity_events)) WHERE user_id IS NOT NULL GROUP BY user_id),
p AS (SELECT * FROM (SELECT * EXCLUDE ("timestamp", payment, device, geo, ts), ts AS event_ts,
    CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
    CAST(hour(ts) AS INTEGER) AS hour, CAST(ts AS DATE) AS date,
    CASE WHEN subtotal > 0 THEN discount_amount / subtotal ELSE 0.0 END AS effective_discount_pct,
    CASE WHEN order_total < 50 THEN 'small' WHEN order_total < 200 THEN 'medium'
      WHEN order_total < 500 THEN 'large' ELSE 'whale' END AS order_size,
    payment."method" AS payment_method, payment.status AS payment_status,
    payment.currency AS payment_currency, payment.transaction_id AS transaction_id,
    device.device_type AS device_type, geo.country AS country, geo.country_code AS country_code, geo.city AS city
  FROM (SELECT *, timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
      THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts FROM purchase_events)) WHERE payment_status = 'success' AND date >= DATE '2026-11-30' - INTERVAL 30 DAY)
SELECT d.u.s AS user_segment, count(DISTINCT p.user_id) AS user_count, CAST(sign(sum(CAST(round(CAST(p.customer_order_count AS DECIMAL(24,6)) * 1000000) AS HUGEINT) * 1)) * ((2 * abs(sum(CAST(round(CAST(p.customer_order_count AS DECIMAL(24,6)) * 1000000) AS HUGEINT) * 1)) + count(p.customer_order_count) * 100000) // (2 * count(p.customer_order_count) * 100000)) AS DOUBLE) / 10 AS avg_orders,
  CAST(sign(sum(CAST(round(CAST(p.customer_total_spend AS DECIMAL(24,6)) * 1000000) AS HUGEINT) * 1)) * ((2 * abs(sum(CAST(round(CAST(p.customer_total_spend AS DECIMAL(24,6)) * 1000000) AS HUGEINT) * 1)) + count(p.customer_total_spend) * 10000) // (2 * count(p.customer_total_spend) * 10000)) AS DOUBLE) / 100 AS avg_ltv, CAST(round(sum(CAST(p.order_total AS DECIMAL(24,6))), 2) AS DOUBLE) AS segment_revenue
FROM p LEFT JOIN d ON p.user_id = d.user_id GROUP BY ALL ORDER BY segment_revenue DESC
