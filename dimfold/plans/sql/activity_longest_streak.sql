-- Longest run of consecutive active days per user (earliest on ties), by gaps and islands.
WITH days AS (
  SELECT DISTINCT user_id, CAST(substr(event_time, 1, 10) AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(substr(event_time, 1, 10) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), islands AS (
  SELECT user_id, day, day - CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS grp FROM days
), runs AS (
  SELECT user_id, COUNT(*) AS len, MIN(day) AS start FROM islands GROUP BY user_id, grp
), ranked AS (
  SELECT user_id, len, start, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY len DESC, start) AS rn FROM runs
)
SELECT r.user_id, CAST(r.len AS INTEGER) AS longest_streak, r.start AS streak_start,
       CAST((SELECT COUNT(*) FROM days d WHERE d.user_id = r.user_id) AS INTEGER) AS active_days
FROM ranked r WHERE rn = 1
