-- Coupons used on more than five paid orders in 30 days. (DuckDB; landed tables as views; as_of 2026-11-30)
SELECT coupon_code, count(DISTINCT order_id) AS orders_used, CAST(sign(sum(CAST(round(CAST(discount_amount AS DECIMAL(24,6)) * 1000000) AS HUGEINT) * 1)) * ((2 * abs(sum(CAST(round(CAST(discount_amount AS DECIMAL(24,6)) * 1000000) AS HUGEINT) * 1)) + count(discount_amount) * 10000) // (2 * count(discount_amount) * 10000)) AS DOUBLE) / 100 AS avg_discount,
  round(avg(effective_discount_pct) * 100, 1) AS avg_discount_pct,
  CAST(round(sum(CAST(order_total AS DECIMAL(24,6))), 2) AS DOUBLE) AS total_revenue_after_discount, CAST(round(sum(CAST(subtotal AS DECIMAL(24,6))), 2) AS DOUBLE) AS total_pre_discount_revenue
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
      THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts FROM purchase_events)) WHERE payment_status = 'success' AND coupon_code IS NOT NULL AND date >= DATE '2026-11-30' - INTERVAL 30 DAY GROUP BY coupon_code
HAVING count(DISTINCT order_id) > 5 ORDER BY total_revenue_after_discount DESC
