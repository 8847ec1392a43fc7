-- Credit keys in two or more rows, with the number of distinct whole rows.
SELECT actorid, filmid, year, COUNT(*) AS n_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM actor_films b
                              WHERE b.actorid = a.actorid AND b.filmid = a.filmid AND b.year = a.year)) AS n_distinct
FROM actor_films a GROUP BY actorid, filmid, year HAVING COUNT(*) >= 2
