-- Distinct users active on the day, in the trailing 7 days and in the trailing 30 days.
WITH days AS (
  SELECT DISTINCT user_id, CAST(substr(event_time, 1, 10) AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(substr(event_time, 1, 10) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), spine AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY) t(d)
)
SELECT s.day,
       COUNT(DISTINCT CASE WHEN a.day = s.day THEN a.user_id END) AS dau,
       COUNT(DISTINCT CASE WHEN a.day BETWEEN s.day - 6 AND s.day THEN a.user_id END) AS wau,
       COUNT(DISTINCT CASE WHEN a.day BETWEEN s.day - 29 AND s.day THEN a.user_id END) AS mau
FROM spine s LEFT JOIN days a ON a.day BETWEEN s.day - 29 AND s.day
GROUP BY s.day
