-- Twenty users with the most valid January hits, ties broken by id.
WITH hits AS (
  SELECT user_id, CAST(substr(event_time, 1, 10) AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(substr(event_time, 1, 10) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), per AS (SELECT user_id, COUNT(*) AS hits, CAST(COUNT(DISTINCT day) AS INTEGER) AS active_days FROM hits GROUP BY user_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY hits DESC, user_id) AS INTEGER) AS rank, user_id, hits, active_days
FROM per ORDER BY hits DESC, user_id LIMIT 20
