-- Calendar over the span of the event dates. (DuckDB; landed tables as views)
WITH d AS (SELECT CAST(timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS DATE) AS date
  FROM (SELECT "timestamp" FROM activity_events UNION ALL SELECT "timestamp" FROM purchase_events))
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, year(d) AS year, quarter(d) AS quarter,
  month(d) AS month, monthname(d) AS month_name, weekofyear(d) AS week_of_year, day(d) AS day_of_month,
  isodow(d) AS day_of_week, dayname(d) AS day_name, isodow(d) > 5 AS is_weekend
FROM (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS d FROM d)
