-- Weeks of activity counted back from 2023-01-31: first digit is 25-31 January.
WITH weeks AS (
  SELECT DISTINCT user_id, (DATE '2023-01-31' - CAST(substr(event_time, 1, 10) AS DATE)) // 7 AS w
  FROM web_events
  WHERE user_id IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(substr(event_time, 1, 10) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), packed AS (
  SELECT user_id, CAST(SUM(pow(2, 4 - w)) AS INTEGER) AS v, CAST(COUNT(*) AS INTEGER) AS n FROM weeks GROUP BY user_id
)
SELECT CAST(user_id AS VARCHAR) AS user_id, v AS weekly_int, lpad(bin(v), 5, '0') AS bits, n AS weeks_active FROM packed
