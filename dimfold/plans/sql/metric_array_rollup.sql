-- Signed-in hits per day of January 2023 (the slot sums of the dense arrays).
WITH hits AS (
  SELECT user_id, CAST(substr(event_time, 1, 10) AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(substr(event_time, 1, 10) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), spine AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY) t(d)
)
SELECT 'site_hits' AS metric_name, DATE '2023-01-01' AS month_start, s.day,
       CAST((SELECT COUNT(*) FROM hits h WHERE h.day = s.day) AS BIGINT) AS total
FROM spine s
