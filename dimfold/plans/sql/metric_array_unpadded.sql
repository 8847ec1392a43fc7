-- Daily hit counts from each user's first hit day to 2023-01-31.
WITH hits AS (
  SELECT user_id, CAST(substr(event_time, 1, 10) AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(substr(event_time, 1, 10) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), firsts AS (SELECT user_id, MIN(day) AS f FROM hits GROUP BY user_id),
grid AS (SELECT u.user_id, u.f + CAST(k AS INTEGER) AS day FROM firsts u, range(0, 31) t(k)
         WHERE u.f + CAST(k AS INTEGER) <= DATE '2023-01-31'),
counts AS (SELECT user_id, day, COUNT(*) AS n FROM hits GROUP BY 1, 2)
SELECT g.user_id, DATE '2023-01-01' AS month_start, 'site_hits' AS metric_name,
       list(CAST(COALESCE(c.n, 0) AS INTEGER) ORDER BY g.day) AS metric_array
FROM grid g LEFT JOIN counts c ON c.user_id = g.user_id AND c.day = g.day
GROUP BY g.user_id
