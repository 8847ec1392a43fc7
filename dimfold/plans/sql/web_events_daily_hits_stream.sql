-- Valid events and distinct signed-in users per event day and lower-cased host.
SELECT CAST(substr(event_time, 1, 10) AS DATE) AS event_day, lower(host) AS host, COUNT(*) AS n_events,
       COUNT(DISTINCT user_id) AS n_users
FROM web_events
WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
  AND TRY_CAST(substr(event_time, 1, 10) AS DATE) IS NOT NULL
GROUP BY 1, 2
