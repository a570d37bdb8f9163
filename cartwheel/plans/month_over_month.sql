-- Month-to-date paid revenue against the whole previous month. (DuckDB; landed tables as views; as_of 2026-11-30)
WITH d AS (SELECT date, count(order_id) AS orders, sum(CAST(order_total AS DECIMAL(24,6))) AS gross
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
      THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts FROM (SELECT * FROM purchase_events WHERE event_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1))) WHERE payment_status = 'success' AND date IS NOT NULL GROUP BY date),
m AS (SELECT sum(gross) FILTER (WHERE date_trunc('month', date) = date_trunc('month', DATE '2026-11-30') - INTERVAL 0 MONTH) AS mtd, sum(orders) FILTER (WHERE date_trunc('month', date) = date_trunc('month', DATE '2026-11-30') - INTERVAL 0 MONTH) AS mtd_orders,
  sum(gross) FILTER (WHERE date_trunc('month', date) = date_trunc('month', DATE '2026-11-30') - INTERVAL 1 MONTH) AS prev FROM d)
SELECT CAST(mtd AS DOUBLE) AS mtd_revenue, CAST(mtd_orders AS BIGINT) AS mtd_orders, CAST(prev AS DOUBLE) AS prev_month_revenue,
  CASE WHEN (CAST(round((prev) * 1000000) AS HUGEINT)) IS NULL OR (CAST(round((prev) * 1000000) AS HUGEINT)) = 0 OR (CAST(round((mtd - prev) * 1000000) AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign((CAST(round((mtd - prev) * 1000000) AS HUGEINT)) * (CAST(round((prev) * 1000000) AS HUGEINT))) * ((2 * abs(CAST(CAST(round((mtd - prev) * 1000000) AS HUGEINT) AS HUGEINT)) * 10000 + abs(CAST(round((prev) * 1000000) AS HUGEINT))) // (2 * abs(CAST(round((prev) * 1000000) AS HUGEINT)))) AS DOUBLE) / 100 END AS mom_growth_pct FROM m
