-- Per source tag: rows, rows without a user, rows with a malformed time, and repeated rows.
WITH tagged AS (
  SELECT *, CASE lower(trim(host)) WHEN 'www.lumenlearn.test' THEN 'web' WHEN 'lumenlearn.test' THEN 'web'
                 WHEN 'api.lumenlearn.test' THEN 'api' WHEN 'admin.lumenlearn.test' THEN 'admin' ELSE 'other' END AS source
  FROM web_events
)
SELECT source, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS n_null_user,
       COUNT(*) FILTER (WHERE event_time IS NULL OR NOT regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                        OR TRY_CAST(substr(event_time, 1, 10) AS DATE) IS NULL) AS n_bad_time,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT url, referrer, user_id, device_id, host, event_time FROM tagged t2
                                         WHERE t2.source = t.source)) AS n_repeated
FROM tagged t GROUP BY source
