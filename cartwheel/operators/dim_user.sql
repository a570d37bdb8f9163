-- One row per user described by the latest activity event. (DuckDB; landed tables as views; as_of 2026-11-30)
SELECT user_id, u.s AS user_segment, u.a AS account_age_days, u.c AS country_code, u.y AS city FROM (SELECT user_id, arg_max({'s': user_segment, 'a': account_age_days, 'c': country_code, 'y': city},
    (event_ts IS NOT NULL AND event_id IS NOT NULL, event_ts, event_id)) AS u
  FROM (SELECT * EXCLUDE ("timestamp", device, geo, ts), ts AS event_ts,
    CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
    CAST(hour(ts) AS INTEGER) AS hour, CAST(ts AS DATE) AS date,
    CASE WHEN contains(referrer, 'google') OR contains(referrer, 'bing') THEN 'organic_search'
      WHEN contains(referrer, 'facebook') OR contains(referrer, 'instagram') OR contains(referrer, 'youtube') THEN 'social'
      WHEN referrer = 'email_campaign' THEN 'email'
      WHEN referrer IS NULL THEN 'direct' ELSE 'referral' END AS channel,
    (session_duration_sec > 300 AND page_views_in_session > 5 AND NOT is_bounce) AS is_high_value_session,
    device.device_type AS device_type, device.os AS os, device.browser AS browser,
    geo.country AS country, geo.country_code AS country_code, geo.city AS city
  FROM (SELECT *, timezone('UTC', CASE WHEN regexp_full_match("timestamp",
      '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
      THEN try_cast("timestamp" AS TIMESTAMPTZ) END) AS ts FROM activity_events)) WHERE user_id IS NOT NULL GROUP BY user_id)
