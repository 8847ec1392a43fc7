-- Snapshot rows per year and class, and how many are active, over 1970-2021.
WITH yr AS (
  SELECT actorid, year, SUM(rating) AS s, COUNT(rating) AS c FROM actor_films WHERE year <= 2021 GROUP BY actorid, year
), firsts AS (SELECT actorid, MIN(year) AS fy FROM yr GROUP BY actorid),
grid AS (
  SELECT f.actorid, CAST(y AS INTEGER) AS current_year FROM firsts f, range(1970, 2022) t(y) WHERE y >= f.fy
), states AS (
  SELECT g.actorid, g.current_year,
         EXISTS (SELECT 1 FROM yr WHERE yr.actorid = g.actorid AND yr.year = g.current_year) AS is_active,
         (SELECT CASE WHEN r.s > 8 * r.c THEN 'star' WHEN r.s > 7 * r.c THEN 'good' WHEN r.s > 6 * r.c THEN 'average' ELSE 'bad' END
          FROM yr r WHERE r.actorid = g.actorid AND r.year <= g.current_year AND r.c > 0
          ORDER BY r.year DESC LIMIT 1) AS quality_class
  FROM grid g
)
SELECT current_year, quality_class, COUNT(*) AS n_actors, COUNT(*) FILTER (WHERE is_active) AS n_active
FROM states GROUP BY current_year, quality_class
