-- Vertices per type: distinct games, players in box scores, and teams.
SELECT 'game' AS type, COUNT(DISTINCT game_id) AS n FROM games
UNION ALL SELECT 'player', COUNT(DISTINCT player_id) FROM game_details
UNION ALL SELECT 'team', COUNT(DISTINCT team_id) FROM teams
