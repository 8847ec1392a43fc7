-- Users first seen on each day and how many of them are active k days later.
WITH days AS (
  SELECT DISTINCT user_id, CAST(substr(event_time, 1, 10) AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(substr(event_time, 1, 10) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), firsts AS (SELECT user_id, MIN(day) AS cohort_day FROM days GROUP BY user_id),
cohorts AS (SELECT cohort_day, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort_day),
grid AS (
  SELECT c.cohort_day, c.cohort_size, CAST(k AS INTEGER) AS day_offset
  FROM cohorts c, range(0, 31) t(k) WHERE c.cohort_day + CAST(k AS INTEGER) <= DATE '2023-01-31'
)
SELECT g.cohort_day, g.day_offset, g.cohort_size,
       (SELECT COUNT(*) FROM firsts f JOIN days a ON a.user_id = f.user_id
        WHERE f.cohort_day = g.cohort_day AND a.day = g.cohort_day + g.day_offset) AS retained
FROM grid g
