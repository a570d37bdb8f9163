-- Sessions, users and add-to-cart rate per A/B variant over 14 days. (DuckDB; landed tables as views; as_of 2026-11-30)
SELECT ab_test_variant, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users,
  count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart_events,
  CASE WHEN (count(DISTINCT session_id)) IS NULL OR (count(DISTINCT session_id)) = 0 OR (count(*) FILTER (WHERE event_type = 'add_to_cart')) IS NULL THEN NULL ELSE CAST(sign((count(*) FILTER (WHERE event_type = 'add_to_cart')) * (count(DISTINCT session_id))) * ((2 * abs(CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS HUGEINT)) * 10000 + abs(count(DISTINCT session_id))) // (2 * abs(count(DISTINCT session_id)))) AS DOUBLE) / 100 END AS add_to_cart_rate_pct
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
      THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts FROM activity_events)) WHERE date >= DATE '2026-11-30' - INTERVAL 14 DAY AND ab_test_variant IS NOT NULL GROUP BY ALL ORDER BY add_to_cart_rate_pct DESC
