-- Start positions outside G, F, C (NULL allowed).
SELECT start_position, COUNT(*) AS n_rows FROM game_details
WHERE start_position IS NOT NULL AND start_position NOT IN ('G', 'F', 'C')
GROUP BY start_position
