WITH hits AS (
  SELECT user_id, url, TRY_CAST(event_time AS TIMESTAMP) AS t
  FROM web_events
  WHERE user_id IS NOT NULL AND regexp_full_match(event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
), instants AS (
  SELECT user_id, t, COUNT(*) AS n, MIN(url) AS url FROM hits WHERE t IS NOT NULL GROUP BY user_id, t
), marked AS (
  SELECT *, CASE WHEN t <= LAG(t) OVER (PARTITION BY user_id ORDER BY t) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM instants
), numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY user_id ORDER BY t) AS session FROM marked
)
SELECT user_id, MIN(t) AS session_start, MAX(t) AS session_end, SUM(n)::BIGINT AS n_hits, FIRST(url ORDER BY t) AS first_url
FROM numbered GROUP BY user_id, session
