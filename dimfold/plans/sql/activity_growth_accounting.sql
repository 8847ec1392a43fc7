-- New, retained, resurrected, churned and stale users on every day of January 2023.
WITH active AS (
  SELECT DISTINCT user_id, CAST(substr(event_time, 1, 10) AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(substr(event_time, 1, 10) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), spine AS (
  SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY)) AS DATE) AS day
), states AS (
  SELECT s.day, a.user_id, MIN(a.day) AS first_day,
         BOOL_OR(a.day = s.day) AS today, BOOL_OR(a.day = s.day - 1) AS yesterday
  FROM spine s JOIN active a ON a.day <= s.day GROUP BY s.day, a.user_id
)
SELECT s.day,
       COUNT(*) FILTER (first_day = s.day) AS n_new,
       COUNT(*) FILTER (today AND yesterday) AS n_retained,
       COUNT(*) FILTER (today AND NOT yesterday AND first_day < s.day) AS n_resurrected,
       COUNT(*) FILTER (yesterday AND NOT today) AS n_churned,
       COUNT(*) FILTER (NOT today AND NOT yesterday) AS n_stale
FROM spine s LEFT JOIN states ON states.day = s.day
GROUP BY s.day
