-- Users per number of days from their first hit day to 2023-01-31 (inclusive).
WITH hits AS (
  SELECT user_id, CAST(substr(event_time, 1, 10) AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(substr(event_time, 1, 10) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
)
SELECT array_length, COUNT(*) AS n_rows
FROM (SELECT CAST(DATE '2023-01-31' - MIN(day) + 1 AS INTEGER) AS array_length FROM hits GROUP BY user_id)
GROUP BY array_length
