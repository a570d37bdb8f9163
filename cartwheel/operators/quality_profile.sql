-- Rows, rows without id and duplicate ids per table and event date. (DuckDB; landed tables as views; as_of 2026-11-30)
WITH a AS (SELECT event_id, CAST(timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
      THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS DATE) AS date FROM activity_events),
p AS (SELECT event_id, items, CAST(timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
      THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS DATE) AS date FROM purchase_events),
l AS (SELECT event_id, date, generate_subscripts(items, 1) AS line_no FROM p WHERE len(items) > 0),
prof AS (
  SELECT 'activity' AS table_name, date, count(*) AS total_rows, count(*) FILTER (WHERE event_id IS NULL) AS null_ids,
    count(DISTINCT event_id) + CASE WHEN count(*) FILTER (WHERE event_id IS NULL) > 0 THEN 1 ELSE 0 END AS ids FROM a GROUP BY date
  UNION ALL
  SELECT 'purchases', date, count(*), count(*) FILTER (WHERE event_id IS NULL),
    count(DISTINCT event_id) + CASE WHEN count(*) FILTER (WHERE event_id IS NULL) > 0 THEN 1 ELSE 0 END FROM p GROUP BY date
  UNION ALL
  SELECT 'order_items', date, count(*), count(*) FILTER (WHERE event_id IS NULL),
    count(DISTINCT (event_id, line_no)) FILTER (WHERE event_id IS NOT NULL) + CASE WHEN count(*) FILTER (WHERE event_id IS NULL) > 0 THEN 1 ELSE 0 END FROM l GROUP BY date)
SELECT table_name, date, CAST(total_rows AS BIGINT) AS total_rows, CAST(null_ids AS BIGINT) AS null_ids,
  CAST(total_rows - ids AS BIGINT) AS duplicates FROM prof
