-- Buyers who order again, by the month of their first paid order. (DuckDB; landed tables as views)
WITH p AS (
  SELECT *, timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts, CAST(round(CAST(order_total AS DECIMAL(24,6)), 2) AS DECIMAL(12,2)) AS total FROM purchase_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1),
o AS (SELECT user_id, date_trunc('month', ts) AS m, total, min(date_trunc('month', ts)) OVER (PARTITION BY user_id) AS f
  FROM p WHERE payment.status = 'success' AND user_id IS NOT NULL AND ts IS NOT NULL),
z AS (SELECT f, count(DISTINCT user_id) AS cohort_size FROM o GROUP BY f)
SELECT CAST(f AS DATE) AS cohort_month, date_diff('month', f, m) AS months_later, count(DISTINCT user_id) AS buyers,
  any_value(cohort_size) AS cohort_size,
  CAST((200000 * count(DISTINCT user_id) + 10 * any_value(cohort_size)) // (20 * any_value(cohort_size)) AS DOUBLE) / 100 AS retention_pct,
  sum(total) AS revenue
FROM o JOIN z USING (f) GROUP BY f, m
