-- Slots 1-3 of the unpadded arrays: hits on each user's first, second and third day since first seen.
WITH hits AS (
  SELECT user_id, CAST(substr(event_time, 1, 10) AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(substr(event_time, 1, 10) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), firsts AS (SELECT user_id, MIN(day) AS f FROM hits GROUP BY user_id),
slots AS (SELECT CAST(i AS INTEGER) AS i FROM range(1, 4) t(i))
SELECT 'site_hits' AS metric_name, DATE '2023-01-01' AS month_start, DATE '2023-01-01' + (s.i - 1) AS day,
       CAST(SUM(CASE WHEN f.f + (s.i - 1) <= DATE '2023-01-31'
                     THEN (SELECT COUNT(*) FROM hits h WHERE h.user_id = f.user_id AND h.day = f.f + (s.i - 1)) END)
            AS BIGINT) AS total
FROM slots s CROSS JOIN firsts f
GROUP BY s.i
