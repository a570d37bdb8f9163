-- Typed activity events decoded from the raw log, one row per user_activity record. (DuckDB; landed tables as views)
WITH s AS (SELECT kafka_partition, kafka_offset,
    CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
    THEN decode(value) END AS v FROM event_feed WHERE topic = 'user_activity')
SELECT CASE WHEN json_type(v, '$.event_id') = 'VARCHAR' THEN json_extract_string(v, '$.event_id') END AS event_id,
  CASE WHEN json_type(v, '$.event_type') = 'VARCHAR' THEN json_extract_string(v, '$.event_type') END AS event_type,
  CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN json_extract_string(v, '$.timestamp') END AS timestamp,
  CASE WHEN json_type(v, '$.user_id') = 'VARCHAR' THEN json_extract_string(v, '$.user_id') END AS user_id,
  CASE WHEN json_type(v, '$.session_id') = 'VARCHAR' THEN json_extract_string(v, '$.session_id') END AS session_id,
  CASE WHEN json_type(v, '$.anonymous') = 'BOOLEAN' THEN CAST(json_extract(v, '$.anonymous') AS BOOLEAN) END AS anonymous,
  CASE WHEN json_type(v, '$.user_segment') = 'VARCHAR' THEN json_extract_string(v, '$.user_segment') END AS user_segment,
  CASE WHEN json_type(v, '$.account_age_days') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.account_age_days') AS INTEGER) END AS account_age_days,
  CASE WHEN json_type(v, '$.page_url') = 'VARCHAR' THEN json_extract_string(v, '$.page_url') END AS page_url,
  CASE WHEN json_type(v, '$.referrer') = 'VARCHAR' THEN json_extract_string(v, '$.referrer') END AS referrer,
  CASE WHEN json_type(v, '$.search_query') = 'VARCHAR' THEN json_extract_string(v, '$.search_query') END AS search_query,
  CASE WHEN json_type(v, '$.product_id') = 'VARCHAR' THEN json_extract_string(v, '$.product_id') END AS product_id,
  CASE WHEN json_type(v, '$.category') = 'VARCHAR' THEN json_extract_string(v, '$.category') END AS category,
  CASE WHEN json_type(v, '$.session_duration_sec') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.session_duration_sec') AS INTEGER) END AS session_duration_sec,
  CASE WHEN json_type(v, '$.page_views_in_session') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.page_views_in_session') AS INTEGER) END AS page_views_in_session,
  CASE WHEN json_type(v, '$.is_bounce') = 'BOOLEAN' THEN CAST(json_extract(v, '$.is_bounce') AS BOOLEAN) END AS is_bounce,
  CASE WHEN json_type(v, '$.device') = 'OBJECT' THEN struct_pack(device_type := CASE WHEN json_type(v, '$.device.device_type') = 'VARCHAR' THEN json_extract_string(v, '$.device.device_type') END, os := CASE WHEN json_type(v, '$.device.os') = 'VARCHAR' THEN json_extract_string(v, '$.device.os') END, browser := CASE WHEN json_type(v, '$.device.browser') = 'VARCHAR' THEN json_extract_string(v, '$.device.browser') END, app_version := CASE WHEN json_type(v, '$.device.app_version') = 'VARCHAR' THEN json_extract_string(v, '$.device.app_version') END, screen_resolution := CASE WHEN json_type(v, '$.device.screen_resolution') = 'VARCHAR' THEN json_extract_string(v, '$.device.screen_resolution') END) END AS device,
  CASE WHEN json_type(v, '$.geo') = 'OBJECT' THEN struct_pack(country := CASE WHEN json_type(v, '$.geo.country') = 'VARCHAR' THEN json_extract_string(v, '$.geo.country') END, country_code := CASE WHEN json_type(v, '$.geo.country_code') = 'VARCHAR' THEN json_extract_string(v, '$.geo.country_code') END, city := CASE WHEN json_type(v, '$.geo.city') = 'VARCHAR' THEN json_extract_string(v, '$.geo.city') END, state := CASE WHEN json_type(v, '$.geo.state') = 'VARCHAR' THEN json_extract_string(v, '$.geo.state') END, latitude := CASE WHEN json_type(v, '$.geo.latitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.geo.latitude') AS DOUBLE) END, longitude := CASE WHEN json_type(v, '$.geo.longitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(v, '$.geo.longitude') AS DOUBLE) END, timezone := CASE WHEN json_type(v, '$.geo.timezone') = 'VARCHAR' THEN json_extract_string(v, '$.geo.timezone') END) END AS geo,
  CASE WHEN json_type(v, '$.ab_test_variant') = 'VARCHAR' THEN json_extract_string(v, '$.ab_test_variant') END AS ab_test_variant,
  kafka_partition, kafka_offset FROM s
