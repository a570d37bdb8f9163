-- Deduplicated purchases of every status with decimal money. (DuckDB; landed tables as views; as_of 2026-11-30)
SELECT event_id, order_id, user_id, session_id, date AS order_date,
    CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS date_key, item_count,
    CAST(round(CAST(subtotal AS DECIMAL(24,6)), 2) AS DECIMAL(12,2)) AS subtotal, CAST(round(CAST(tax AS DECIMAL(24,6)), 2) AS DECIMAL(10,2)) AS tax,
    CAST(round(CAST(shipping_cost AS DECIMAL(24,6)), 2) AS DECIMAL(10,2)) AS shipping_cost, CAST(round(CAST(discount_amount AS DECIMAL(24,6)), 2) AS DECIMAL(10,2)) AS discount_amount,
    CAST(round(CAST(order_total AS DECIMAL(24,6)), 2) AS DECIMAL(12,2)) AS order_total, coupon_code, shipping_method, warehouse_id, is_gift,
    payment_method, payment_status, payment_currency, transaction_id, device_type, country_code, city, order_size,
    customer_order_count, CAST(round(CAST(customer_total_spend AS DECIMAL(24,6)), 2) AS DECIMAL(14,2)) AS customer_total_spend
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
      THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts FROM (SELECT * FROM purchase_events WHERE event_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1)))
