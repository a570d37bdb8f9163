-- Rows per curated table and date after rewriting one day twice. (DuckDB; landed tables as views; as_of 2026-11-30)
WITH ds AS (SELECT date, country_code, payment_currency, count(order_id) AS orders, sum(CAST(order_total AS DECIMAL(24,6))) AS gross,
    sum(CAST(discount_amount AS DECIMAL(24,6))) AS disc, CAST(sign(sum(CAST(round(CAST(order_total AS DECIMAL(24,6)) * 1000000) AS HUGEINT) * 1)) * ((2 * abs(sum(CAST(round(CAST(order_total AS DECIMAL(24,6)) * 1000000) AS HUGEINT) * 1)) + count(order_total) * 10000) // (2 * count(order_total) * 10000)) AS DOUBLE) / 100 AS aov, count(DISTINCT user_id) AS buyers,
    sum(item_count) AS units, count(*) FILTER (WHERE is_gift) AS gifts
  FROM (SELECT * EXCLUDE ("timestamp", payment, device, geo, ts), ts AS event_ts,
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
      THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts FROM (SELECT * FROM purchase_events WHERE event_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1))) WHERE payment_status = 'success' AND date IS NOT NULL GROUP BY date, country_code, payment_currency), cp AS (SELECT date, category, subcategory FROM (SELECT * EXCLUDE (items, it), CAST(line_no AS INTEGER) AS line_no, it.product_id AS product_id, it.product_name AS product_name,
    it.category AS category, it.subcategory AS subcategory, it.brand AS brand, it.sku AS sku,
    it.price AS unit_price, it.quantity AS quantity, it.discount_pct AS discount_pct, it.final_price AS item_revenue
  FROM (SELECT *, unnest(items) AS it, generate_subscripts(items, 1) - 1 AS line_no FROM (SELECT * EXCLUDE ("timestamp", payment, device, geo, ts), ts AS event_ts,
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
      THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts FROM (SELECT * FROM purchase_events WHERE event_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1))) WHERE len(items) > 0))
  WHERE payment_status = 'success' AND date IS NOT NULL GROUP BY date, category, subcategory), fm AS (SELECT date, event_type, country_code, device_type, channel FROM (SELECT * EXCLUDE ("timestamp", device, geo, ts), ts AS event_ts,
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
  GROUP BY date, event_type, country_code, device_type, channel)
SELECT 'daily_sales' AS table_name, date, count(*) AS rows FROM ds GROUP BY date
UNION ALL SELECT 'category_performance', date, count(*) FROM cp GROUP BY date
UNION ALL SELECT 'funnel_metrics', date, count(*) FROM fm GROUP BY date
