-- Ten player names with the highest single-game points, NULL first, ties by name.
WITH apps AS (
  SELECT DISTINCT game_id, player_id FROM game_details
), best AS (
  SELECT n.player_name, MAX(d.pts) AS max_points
  FROM (SELECT player_id, MAX(player_name) AS player_name FROM game_details GROUP BY player_id) n
  JOIN (SELECT game_id, player_id, pts FROM game_details) d ON d.player_id = n.player_id
  GROUP BY n.player_name
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY max_points DESC NULLS FIRST, player_name) AS INTEGER) AS rank,
       player_name, max_points
FROM best ORDER BY max_points DESC NULLS FIRST, player_name LIMIT 10
