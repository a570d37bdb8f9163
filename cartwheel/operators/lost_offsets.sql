-- Runs of log offsets that never landed. (DuckDB; landed tables as views)
WITH r AS (
  SELECT 'user_activity' AS topic, kafka_partition, kafka_offset, "timestamp" AS text FROM activity_events
  UNION SELECT 'purchases', kafka_partition, kafka_offset, "timestamp" FROM purchase_events),
t AS (SELECT topic, kafka_partition, kafka_offset, timezone('UTC', CASE WHEN regexp_full_match(text,
    '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(text AS TIMESTAMPTZ) END) AS ts FROM r),
n AS (SELECT *, lead(kafka_offset) OVER w AS next, lead(ts) OVER w AS next_ts FROM t
  WINDOW w AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset))
SELECT topic, kafka_partition, kafka_offset + 1 AS first_lost, next - 1 AS last_lost, next - kafka_offset - 1 AS lost,
  ts AS ts_before, next_ts AS ts_after FROM n WHERE next - kafka_offset > 1
