-- 32-day activity bitmap as of 2023-01-31: a day d days old sets bit 31 - d.
WITH days AS (
  SELECT DISTINCT user_id, CAST(substr(event_time, 1, 10) AS DATE) AS day
  FROM web_events
  WHERE user_id IS NOT NULL
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
    AND TRY_CAST(substr(event_time, 1, 10) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
), packed AS (
  SELECT user_id,
         CAST(SUM(CASE WHEN DATE '2023-01-31' - day BETWEEN 0 AND 31
                       THEN CAST(pow(2, 31 - (DATE '2023-01-31' - day)) AS BIGINT) ELSE 0 END) AS BIGINT) AS v
  FROM days GROUP BY user_id
)
SELECT CAST(user_id AS VARCHAR) AS user_id, v AS datelist_int, lpad(bin(v), 32, '0') AS bits,
       v <> 0 AS monthly_active, (v & 4261412864) <> 0 AS weekly_active, (v & 2147483648) <> 0 AS daily_active
FROM packed
