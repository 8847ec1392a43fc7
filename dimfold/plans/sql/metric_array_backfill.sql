-- 31 daily hit counts per user for January 2023, zero on idle days.
WITH hits AS (
  SELECT user_id, CAST(substr(event_time, 1, 10) AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(substr(event_time, 1, 10) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), users AS (SELECT DISTINCT user_id FROM hits),
grid AS (SELECT u.user_id, CAST(k AS INTEGER) AS k FROM users u, range(0, 31) t(k)),
counts AS (SELECT user_id, day - DATE '2023-01-01' AS k, COUNT(*) AS n FROM hits GROUP BY 1, 2)
SELECT g.user_id, DATE '2023-01-01' AS month_start, 'site_hits' AS metric_name,
       list(CAST(COALESCE(c.n, 0) AS INTEGER) ORDER BY g.k) AS metric_array
FROM grid g LEFT JOIN counts c ON c.user_id = g.user_id AND c.k = g.k
GROUP BY g.user_id
