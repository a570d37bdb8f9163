-- What visitors search for, and how many searches led to a product view or a cart. (DuckDB; landed tables as views)
WITH a AS (
  SELECT *, timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts FROM activity_events WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) = 1),
n AS (SELECT *, sum(CASE WHEN event_type = 'search' THEN 1 ELSE 0 END) OVER (
    PARTITION BY session_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS nth FROM a WHERE session_id IS NOT NULL AND ts IS NOT NULL),
led AS (SELECT session_id, nth, bool_or(event_type = 'product_view') AS viewed, bool_or(event_type = 'add_to_cart') AS carted
  FROM n GROUP BY ALL),
s AS (SELECT a.*, led.viewed, led.carted, trim(regexp_replace(lower(a.search_query), '[ \t\r\n]+', ' ', 'g')) AS term
  FROM a LEFT JOIN n ON a.event_id = n.event_id LEFT JOIN led ON n.session_id = led.session_id AND n.nth = led.nth
  WHERE a.event_type = 'search' AND a.search_query IS NOT NULL)
SELECT term, count(*) AS searches, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
  count(*) FILTER (viewed) AS viewed, count(*) FILTER (carted) AS carted,
  round(CAST(count(*) FILTER (viewed) * 100 AS DECIMAL(24,6)) / count(*), 2) AS view_pct
FROM s GROUP BY term
