-- Valid events typed: time without zone, event day, lower-cased host; repeats and NULL users kept.
SELECT url, referrer, user_id, device_id, lower(host) AS host, CAST(event_time AS TIMESTAMP) AS event_time,
       CAST(substr(event_time, 1, 10) AS DATE) AS event_day
FROM web_events
WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
  AND TRY_CAST(substr(event_time, 1, 10) AS DATE) IS NOT NULL
