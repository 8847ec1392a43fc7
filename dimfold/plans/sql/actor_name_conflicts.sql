-- Actor ids carrying two or more exact spellings.
SELECT actorid, list(DISTINCT actor ORDER BY actor) AS names, COUNT(*) AS n_rows
FROM actor_films GROUP BY actorid HAVING COUNT(DISTINCT actor) >= 2
