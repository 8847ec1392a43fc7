-- Every credit as (actor, film fields), repeats and NULLs kept: the flattened 2021 film history.
SELECT actorid, film, votes, rating, filmid FROM actor_films WHERE year <= 2021
