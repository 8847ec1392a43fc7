-- Type-2 versions of (class, activity) up to 2021, by gaps and islands over the yearly states.
WITH yr AS (
  SELECT actorid, year, SUM(rating) AS s, COUNT(rating) AS c FROM actor_films WHERE year <= 2021 GROUP BY actorid, year
), firsts AS (SELECT actorid, MIN(year) AS fy FROM yr GROUP BY actorid),
grid AS (
  SELECT f.actorid, CAST(y AS INTEGER) AS yy FROM firsts f, range(1970, 2022) t(y) WHERE y >= f.fy
), states AS (
  SELECT g.actorid, g.yy,
         EXISTS (SELECT 1 FROM yr WHERE yr.actorid = g.actorid AND yr.year = g.yy) AS is_active,
         (SELECT CASE WHEN r.s > 8 * r.c THEN 'star' WHEN r.s > 7 * r.c THEN 'good' WHEN r.s > 6 * r.c THEN 'average' ELSE 'bad' END
          FROM yr r WHERE r.actorid = g.actorid AND r.year <= g.yy AND r.c > 0
          ORDER BY r.year DESC LIMIT 1) AS quality_class
  FROM grid g
), marked AS (
  SELECT *, CASE WHEN LAG(quality_class) OVER w IS NOT DISTINCT FROM quality_class
                  AND LAG(is_active) OVER w IS NOT DISTINCT FROM is_active
                  AND LAG(yy) OVER w IS NOT NULL THEN 0 ELSE 1 END AS chg
  FROM states WINDOW w AS (PARTITION BY actorid ORDER BY yy)
), runs AS (
  SELECT *, SUM(chg) OVER (PARTITION BY actorid ORDER BY yy) AS run FROM marked
)
SELECT actorid, any_value(quality_class) AS quality_class, any_value(is_active) AS is_active,
       CAST(MIN(yy) AS INTEGER) AS start_year, CAST(MAX(yy) AS INTEGER) AS end_year, 2021 AS snapshot_year
FROM runs GROUP BY actorid, run
