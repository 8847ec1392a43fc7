-- Wins and losses per team and season over decided games.
WITH sides AS (
  SELECT home_team_id AS team_id, season, home_team_wins = 1 AS won FROM games WHERE home_team_wins IS NOT NULL
  UNION ALL
  SELECT visitor_team_id, season, home_team_wins = 0 FROM games WHERE home_team_wins IS NOT NULL
)
SELECT team_id, season, COUNT(*) AS games, COUNT(*) FILTER (WHERE won) AS wins,
       COUNT(*) - COUNT(*) FILTER (WHERE won) AS losses
FROM sides GROUP BY team_id, season
