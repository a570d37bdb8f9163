-- Orders of every status over 7 days by payment method and currency. (DuckDB; landed tables as views; as_of 2026-11-30)
SELECT payment_method, payment_currency, count(order_id) AS total_orders, count(*) FILTER (WHERE payment_status = 'success') AS successful,
  count(*) FILTER (WHERE payment_status = 'failed') AS failed,
  CASE WHEN (count(order_id)) IS NULL OR (count(order_id)) = 0 OR (count(*) FILTER (WHERE payment_status = 'failed')) IS NULL THEN NULL ELSE CAST(sign((count(*) FILTER (WHERE payment_status = 'failed')) * (count(order_id))) * ((2 * abs(CAST(count(*) FILTER (WHERE payment_status = 'failed') AS HUGEINT)) * 10000 + abs(count(order_id))) // (2 * abs(count(order_id)))) AS DOUBLE) / 100 END AS failure_rate_pct,
  coalesce(CAST(round(sum(CAST(order_total AS DECIMAL(24,6))) FILTER (WHERE payment_status = 'success'), 2) AS DOUBLE), 0.0) AS gross_revenue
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
      THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts FROM purchase_events)) WHERE date >= DATE '2026-11-30' - INTERVAL 7 DAY GROUP BY ALL ORDER BY gross_revenue DESC
