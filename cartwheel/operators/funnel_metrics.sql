-- Funnel-step traffic per date, step, country, device and channel. (DuckDB; landed tables as views; as_of 2026-11-30)
SELECT date, event_type, country_code, device_type, channel, count(*) AS event_count,
  count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users, avg(session_duration_sec) AS avg_session_sec,
  count(*) FILTER (WHERE is_bounce) AS bounces,
  CASE WHEN count(DISTINCT session_id) = 0 THEN NULL ELSE (count(*) FILTER (WHERE is_bounce)) / count(DISTINCT session_id) END AS bounce_rate,
  date AS processing_date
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
      THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts FROM (SELECT * FROM activity_events WHERE event_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1)))
WHERE date IS NOT NULL AND event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout_start')
GROUP BY date, event_type, country_code, device_type, channel
