-- Actors moving from their class in year Y-1 to their class in Y, over the yearly snapshots.
WITH yr AS (
  SELECT actorid, year, SUM(rating) AS s, COUNT(rating) AS c FROM actor_films WHERE year <= 2021 GROUP BY actorid, year
), firsts AS (SELECT actorid, MIN(year) AS fy FROM yr GROUP BY actorid),
grid AS (
  SELECT f.actorid, CAST(y AS INTEGER) AS yy FROM firsts f, range(1970, 2022) t(y) WHERE y >= f.fy
), states AS (
  SELECT g.actorid, g.yy,
         (SELECT CASE WHEN r.s > 8 * r.c THEN 'star' WHEN r.s > 7 * r.c THEN 'good' WHEN r.s > 6 * r.c THEN 'average' ELSE 'bad' END
          FROM yr r WHERE r.actorid = g.actorid AND r.year <= g.yy AND r.c > 0
          ORDER BY r.year DESC LIMIT 1) AS quality_class
  FROM grid g
)
SELECT b.yy AS year, a.quality_class AS from_class, b.quality_class AS to_class, COUNT(*) AS n_actors
FROM states a JOIN states b ON b.actorid = a.actorid AND b.yy = a.yy + 1
GROUP BY 1, 2, 3
