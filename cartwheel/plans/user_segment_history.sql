-- Every segment a user has held, with the paid orders placed meanwhile. (DuckDB; landed tables as views)
WITH a AS (
  SELECT *, timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts FROM activity_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1),
o AS (
  SELECT user_id, payment.status AS status, timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts,
    CAST(round(CAST(order_total AS DECIMAL(24,6)), 2) AS DECIMAL(12,2)) AS total FROM purchase_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1),
s AS (SELECT user_id, user_segment, ts, event_id, lag(user_segment) OVER w AS before FROM a
  WHERE user_id IS NOT NULL AND user_segment IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
h AS (SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, user_segment, ts AS valid_from, lead(ts) OVER w AS valid_to
  FROM s WHERE before IS DISTINCT FROM user_segment WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
b AS (SELECT o.user_id, o.total, coalesce((SELECT max(version) FROM h WHERE h.user_id = o.user_id AND h.valid_from <= o.ts), 1) AS version
  FROM o WHERE status = 'success' AND ts IS NOT NULL)
SELECT h.*, count(b.user_id) AS orders, CAST(sum(b.total) AS DECIMAL(22,2)) AS revenue
FROM h LEFT JOIN b ON h.user_id = b.user_id AND h.version = b.version GROUP BY ALL
