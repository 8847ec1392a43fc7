-- Date lists as of 2023-01-31: every distinct active day since 2023-01-01, newest first.
WITH days AS (
  SELECT DISTINCT user_id, CAST(substr(event_time, 1, 10) AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(substr(event_time, 1, 10) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
)
SELECT CAST(user_id AS VARCHAR) AS user_id, list(day ORDER BY day DESC) AS dates_active, DATE '2023-01-31' AS date
FROM days GROUP BY user_id
