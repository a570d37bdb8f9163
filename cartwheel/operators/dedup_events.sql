-- First copy of every event id in both landed tables. (DuckDB; landed tables as views; as_of 2026-11-30)
SELECT 'activity' AS source, event_id, event_type, user_id, "timestamp", kafka_partition, kafka_offset FROM (SELECT * FROM activity_events WHERE event_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1)
UNION ALL
SELECT 'purchase', event_id, event_type, user_id, "timestamp", kafka_partition, kafka_offset FROM (SELECT * FROM purchase_events WHERE event_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1)
