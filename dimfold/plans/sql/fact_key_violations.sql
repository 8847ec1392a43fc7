-- Declared fact keys (date, team, player) held by two or more (game, team, player) rows.
WITH keys AS (
  SELECT DISTINCT d.game_id, d.team_id, d.player_id, g.game_date_est
  FROM game_details d JOIN games g ON g.game_id = d.game_id
)
SELECT game_date_est AS dim_game_date, team_id AS dim_team_id, player_id AS dim_player_id, COUNT(*) AS n_rows
FROM keys GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
