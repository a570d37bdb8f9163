-- Paid deduplicated order lines per date, category and subcategory. (DuckDB; landed tables as views; as_of 2026-11-30)
SELECT date, category, subcategory, CAST(sum(CAST(item_revenue AS DECIMAL(24,6))) AS DOUBLE) AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold,
  count(DISTINCT order_id) AS orders_with_category, CAST(avg(CAST(discount_pct AS DECIMAL(24,6))) AS DOUBLE) AS avg_discount_pct,
  count(DISTINCT user_id) AS unique_buyers, date AS processing_date
FROM (SELECT * EXCLUDE (items, it), CAST(line_no AS INTEGER) AS line_no, it.product_id AS product_id, it.product_name AS product_name,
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
      THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts FROM (SELECT * FROM purchase_events WHERE event_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1))) WHERE len(items) > 0)) WHERE payment_status = 'success' AND date IS NOT NULL GROUP BY date, category, subcategory
