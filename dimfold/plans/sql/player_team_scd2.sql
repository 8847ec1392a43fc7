-- Runs of games that a player played for one team, in order of date, game and team.
WITH played AS (
  SELECT DISTINCT d.player_id, d.team_id, d.game_id, g.game_date_est AS day
  FROM game_details d JOIN games g ON g.game_id = d.game_id
), ordered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY day, game_id, team_id)
          - ROW_NUMBER() OVER (PARTITION BY player_id, team_id ORDER BY day, game_id) AS island
  FROM played
), runs AS (
  SELECT player_id, team_id, island, MIN(day) AS start_date, MAX(day) AS end_date, MIN((day, game_id, team_id)) AS head
  FROM ordered GROUP BY player_id, team_id, island
)
SELECT player_id, CAST(ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY head) AS INTEGER) AS version, team_id, start_date, end_date
FROM runs
