-- Valid events dated outside January 2023, per day.
SELECT CAST(substr(event_time, 1, 10) AS DATE) AS event_day, COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS n_users
FROM web_events
WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
  AND TRY_CAST(substr(event_time, 1, 10) AS DATE) IS NOT NULL
  AND (TRY_CAST(substr(event_time, 1, 10) AS DATE) < DATE '2023-01-01' OR TRY_CAST(substr(event_time, 1, 10) AS DATE) > DATE '2023-01-31')
GROUP BY 1
