-- Team ids repeated by the feed, with the number of distinct whole rows.
SELECT team_id, COUNT(*) AS n_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM teams b WHERE b.team_id = a.team_id)) AS n_distinct
FROM teams a GROUP BY team_id HAVING COUNT(*) >= 2
