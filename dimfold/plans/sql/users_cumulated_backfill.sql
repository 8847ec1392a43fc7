-- Every daily date-list snapshot of January 2023: users seen by day D with their days up to D, newest first.
WITH days AS (
  SELECT DISTINCT user_id, CAST(substr(event_time, 1, 10) AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(substr(event_time, 1, 10) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), spine AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY) t(d)
)
SELECT CAST(a.user_id AS VARCHAR) AS user_id, list(a.day ORDER BY a.day DESC) AS dates_active, s.date
FROM spine s JOIN days a ON a.day <= s.date
GROUP BY a.user_id, s.date
