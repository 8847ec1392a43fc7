-- Games whose header score differs from the summed points of home and away fact rows.
-- One box-score row per key: the greatest whole row in column order, NULL lowest.
WITH d AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY game_id, team_id, player_id ORDER BY player_name DESC NULLS LAST, start_position DESC NULLS LAST, comment DESC NULLS LAST, min DESC NULLS LAST, fgm DESC NULLS LAST, fga DESC NULLS LAST, fg3m DESC NULLS LAST, fg3a DESC NULLS LAST, ftm DESC NULLS LAST, fta DESC NULLS LAST, oreb DESC NULLS LAST, dreb DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST, stl DESC NULLS LAST, blk DESC NULLS LAST, "TO" DESC NULLS LAST, pf DESC NULLS LAST, pts DESC NULLS LAST, plus_minus DESC NULLS LAST) AS rn
    FROM game_details
  ) WHERE rn = 1
), sums AS (
  SELECT g.game_id, g.pts_home, g.pts_away,
         CAST(COALESCE(SUM(COALESCE(d.pts, 0)) FILTER (WHERE d.team_id = g.home_team_id), 0) AS BIGINT) AS home_sum,
         CAST(COALESCE(SUM(COALESCE(d.pts, 0)) FILTER (WHERE d.team_id <> g.home_team_id), 0) AS BIGINT) AS away_sum
  FROM games g LEFT JOIN d ON d.game_id = g.game_id
  WHERE g.pts_home IS NOT NULL AND g.pts_away IS NOT NULL
  GROUP BY g.game_id, g.pts_home, g.pts_away
)
SELECT game_id, pts_home, home_sum, pts_away, away_sum FROM sums
WHERE home_sum <> pts_home OR away_sum <> pts_away
