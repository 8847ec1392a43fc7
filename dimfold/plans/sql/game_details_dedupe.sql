-- One box-score row per (game, team, player): of those that differ, the greatest in column order, NULL lowest.
SELECT game_id, team_id, player_id, player_name, comment, min, pts FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY game_id, team_id, player_id ORDER BY player_name DESC NULLS LAST, comment DESC NULLS LAST, min DESC NULLS LAST, pts DESC NULLS LAST) AS rn
  FROM game_details
) WHERE rn = 1
