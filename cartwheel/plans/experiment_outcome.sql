-- Buyers of each test variant, compared with the control. (DuckDB; landed tables as views)
WITH a AS (
  SELECT *, timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts FROM activity_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1),
o AS (
  SELECT user_id, payment.status AS status, timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts,
    CAST(round(CAST(order_total AS DECIMAL(24,6)), 2) AS DECIMAL(12,2)) AS total FROM purchase_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1),
x AS (SELECT user_id, any_value(ab_test_variant) AS v, min(ts) AS since FROM a
  WHERE user_id IS NOT NULL AND ab_test_variant IS NOT NULL AND ts IS NOT NULL GROUP BY user_id HAVING count(DISTINCT ab_test_variant) = 1),
u AS (SELECT x.user_id, v, count(o.ts) > 0 AS bought, coalesce(sum(o.total), 0) AS revenue
  FROM x LEFT JOIN o ON o.user_id = x.user_id AND o.ts >= x.since AND o.status = 'success' GROUP BY ALL),
g AS (SELECT v, count(*) AS n, count(*) FILTER (bought) AS b, CAST(sum(revenue) AS DOUBLE) / count(*) AS r FROM u GROUP BY v),
k AS (SELECT g.*, g.b / g.n AS c, z.n AS n0, z.b / z.n AS c0, (g.b + z.b) / (g.n + z.n) AS p
  FROM g LEFT JOIN g z ON z.v = 'control' AND g.v <> 'control'),
t AS (SELECT *, (c - c0) / nullif(sqrt(p * (1 - p) * (1 / n + 1 / n0)), 0) AS z FROM k)
SELECT v AS ab_test_variant, n AS users, b AS buyers, 100 * c AS conversion_pct, r AS revenue_per_user,
  100 * (c / nullif(c0, 0) - 1) AS uplift_pct, z AS z_score, abs(z) >= 1.96 AS significant FROM t
