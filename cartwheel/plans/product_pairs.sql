-- Products bought together in one paid order. (DuckDB; landed tables as views)
WITH p AS (
  SELECT *, timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts, CAST(round(CAST(order_total AS DECIMAL(24,6)), 2) AS DECIMAL(12,2)) AS total FROM purchase_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1),
b AS (SELECT DISTINCT event_id, i.product_id AS id FROM (SELECT event_id, unnest(items) AS i FROM p WHERE payment.status = 'success')
  WHERE i.product_id IS NOT NULL),
n AS (SELECT id, count(*) AS n FROM b GROUP BY id)
SELECT x.id AS product_a, y.id AS product_b, count(*) AS baskets, any_value(nx.n) AS baskets_a, any_value(ny.n) AS baskets_b,
  count(*) * (SELECT count(DISTINCT event_id) FROM b)::DOUBLE / (any_value(nx.n)::DOUBLE * any_value(ny.n)) AS lift
FROM b x JOIN b y ON x.event_id = y.event_id AND x.id < y.id JOIN n nx ON nx.id = x.id JOIN n ny ON ny.id = y.id
GROUP BY x.id, y.id
