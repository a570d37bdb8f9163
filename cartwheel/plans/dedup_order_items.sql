-- Order lines of the first copy of every purchase. (DuckDB; landed tables as views; as_of 2026-11-30)
SELECT event_id, line_no, order_id, product_id, quantity, unit_price, discount_pct, item_revenue
FROM (SELECT * EXCLUDE (items, it), CAST(line_no AS INTEGER) AS line_no, it.product_id AS product_id, it.product_name AS product_name,
    it.category AS category, it.subcategory AS subcategory, it.brand AS brand, it.sku AS sku,
    it.price AS unit_price, it.quantity AS quantity, it.discount_pct AS discount_pct, it.final_price AS item_revenue
  FROM (SELECT *, unnest(items) AS it, generate_subscripts(items, 1) - 1 AS line_no FROM (SELECT * FROM (SELECT * FROM purchase_events WHERE event_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1)) WHERE len(items) > 0))
