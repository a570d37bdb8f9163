-- Distinct sessions per funnel step and day over 7 days, with conversion rates. (DuckDB; landed tables as views; as_of 2026-11-30)
WITH s AS (SELECT date, event_type, count(DISTINCT session_id) AS n FROM (SELECT * EXCLUDE ("timestamp", device, geo, ts), ts AS event_ts,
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
      THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts FROM activity_events))
  WHERE date >= DATE '2026-11-30' - INTERVAL 7 DAY AND event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout_start') GROUP BY ALL),
w AS (SELECT date, max(n) FILTER (WHERE event_type = 'page_view') AS page_views, max(n) FILTER (WHERE event_type = 'product_view') AS product_views,
  max(n) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart, max(n) FILTER (WHERE event_type = 'checkout_start') AS checkout_start FROM s GROUP BY date)
SELECT date, page_views, product_views, add_to_cart, checkout_start, CASE WHEN (page_views) IS NULL OR (page_views) = 0 OR (product_views) IS NULL THEN NULL ELSE CAST(sign((product_views) * (page_views)) * ((2 * abs(CAST(product_views AS HUGEINT)) * 10000 + abs(page_views)) // (2 * abs(page_views))) AS DOUBLE) / 100 END AS page_to_pdp_pct,
  CASE WHEN (product_views) IS NULL OR (product_views) = 0 OR (add_to_cart) IS NULL THEN NULL ELSE CAST(sign((add_to_cart) * (product_views)) * ((2 * abs(CAST(add_to_cart AS HUGEINT)) * 10000 + abs(product_views)) // (2 * abs(product_views))) AS DOUBLE) / 100 END AS pdp_to_cart_pct, CASE WHEN (add_to_cart) IS NULL OR (add_to_cart) = 0 OR (checkout_start) IS NULL THEN NULL ELSE CAST(sign((checkout_start) * (add_to_cart)) * ((2 * abs(CAST(checkout_start AS HUGEINT)) * 10000 + abs(add_to_cart)) // (2 * abs(add_to_cart))) AS DOUBLE) / 100 END AS cart_to_checkout_pct
FROM w ORDER BY date DESC
