-- Per player and season over the fact rows (one per game, team and player of a known game).
-- One box-score row per key: the greatest whole row in column order, NULL lowest.
WITH d AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY game_id, team_id, player_id ORDER BY player_name DESC NULLS LAST, start_position DESC NULLS LAST, comment DESC NULLS LAST, min DESC NULLS LAST, fgm DESC NULLS LAST, fga DESC NULLS LAST, fg3m DESC NULLS LAST, fg3a DESC NULLS LAST, ftm DESC NULLS LAST, fta DESC NULLS LAST, oreb DESC NULLS LAST, dreb DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST, stl DESC NULLS LAST, blk DESC NULLS LAST, "TO" DESC NULLS LAST, pf DESC NULLS LAST, pts DESC NULLS LAST, plus_minus DESC NULLS LAST) AS rn
    FROM game_details
  ) WHERE rn = 1
), f AS (
  SELECT d.player_id, g.season, d.pts,
         coalesce(position('DNP' IN d.comment) > 0 OR position('DND' IN d.comment) > 0
                  OR position('NWT' IN d.comment) > 0, false) AS absent,
         CASE WHEN d.min IS NULL THEN NULL
              WHEN NOT regexp_full_match(trim(split_part(d.min, ':', 1), ' '), '[0-9]+') THEN NULL
              WHEN position(':' IN d.min) = 0 THEN CAST(CAST(trim(d.min, ' ') AS DOUBLE) AS FLOAT)
              WHEN NOT regexp_full_match(trim(split_part(d.min, ':', 2), ' '), '[0-9]+') THEN NULL
              ELSE CAST(CAST(trim(split_part(d.min, ':', 1), ' ') AS DOUBLE)
                        + CAST(trim(split_part(d.min, ':', 2), ' ') AS DOUBLE) / 60.0 AS FLOAT) END AS minutes
  FROM d JOIN games g ON g.game_id = d.game_id
)
SELECT player_id AS dim_player_id, season AS dim_season, COUNT(*) AS games,
       COUNT(*) FILTER (WHERE NOT absent) AS games_played,
       CAST(SUM(pts) AS BIGINT) AS total_points, SUM(CAST(minutes AS DOUBLE)) AS total_minutes,
       CASE WHEN COUNT(*) FILTER (WHERE NOT absent) > 0
            THEN CAST(SUM(pts) AS DOUBLE) / COUNT(*) FILTER (WHERE NOT absent) END AS points_per_game
FROM f GROUP BY player_id, season
