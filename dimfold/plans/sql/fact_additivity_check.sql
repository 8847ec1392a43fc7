-- Per season: the sum over teams of distinct players against distinct players overall.
WITH f AS (
  SELECT DISTINCT g.season, d.team_id, d.player_id FROM game_details d JOIN games g ON g.game_id = d.game_id
)
SELECT season AS dim_season, COUNT(*) AS team_sum, COUNT(DISTINCT player_id) AS total,
       COUNT(*) = COUNT(DISTINCT player_id) AS additive
FROM f GROUP BY season
