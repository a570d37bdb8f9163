-- Per topic and arrival day, records with an event time and those later than a 5-minute watermark. (DuckDB; landed tables as views)
WITH s AS (SELECT topic, timezone('UTC', broker_ts) AS bts, decode(value) AS v FROM event_feed),
j AS (SELECT topic, bts, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
        AND json_type(v, '$.timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.timestamp') END AS t FROM s),
e AS (SELECT topic, bts, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
      THEN timezone('UTC', try_cast(t AS TIMESTAMPTZ)) END AS ets FROM j),
m AS (SELECT topic, bts, ets, max(ets) OVER (PARTITION BY topic ORDER BY bts
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS mx FROM e WHERE ets IS NOT NULL)
SELECT topic, CAST(bts AS DATE) AS arrival_date, count(*) AS records,
  count(*) FILTER (WHERE mx IS NOT NULL AND ets < mx - INTERVAL 5 MINUTE) AS late_records,
  CASE WHEN (count(*)) IS NULL OR (count(*)) = 0 OR (count(*) FILTER (WHERE mx IS NOT NULL AND ets < mx - INTERVAL 5 MINUTE)) IS NULL THEN NULL ELSE CAST(sign((count(*) FILTER (WHERE mx IS NOT NULL AND ets < mx - INTERVAL 5 MINUTE)) * (count(*))) * ((2 * abs(CAST(count(*) FILTER (WHERE mx IS NOT NULL AND ets < mx - INTERVAL 5 MINUTE) AS HUGEINT)) * 10000 + abs(count(*))) // (2 * abs(count(*)))) AS DOUBLE) / 100 END AS late_pct
FROM m GROUP BY ALL
