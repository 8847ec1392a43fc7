-- The player-game fact table: one box-score row per (game, team, player) of a known game (the greatest
-- whole row in column order, NULL lowest), with game date and season, home flag, absence flags and minutes.
WITH d AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY game_id, team_id, player_id ORDER BY player_name DESC NULLS LAST, start_position DESC NULLS LAST, comment DESC NULLS LAST, min DESC NULLS LAST, fgm DESC NULLS LAST, fga DESC NULLS LAST, fg3m DESC NULLS LAST, fg3a DESC NULLS LAST, ftm DESC NULLS LAST, fta DESC NULLS LAST, oreb DESC NULLS LAST, dreb DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST, stl DESC NULLS LAST, blk DESC NULLS LAST, "TO" DESC NULLS LAST, pf DESC NULLS LAST, pts DESC NULLS LAST, plus_minus DESC NULLS LAST) AS rn
    FROM game_details
  ) WHERE rn = 1
)
SELECT d.game_id AS dim_game_id, g.game_date_est AS dim_game_date, g.season AS dim_season, d.team_id AS dim_team_id,
       d.player_id AS dim_player_id, d.player_name AS dim_player_name, d.start_position AS dim_start_position,
       d.team_id = g.home_team_id AS dim_is_playing_at_home,
       coalesce(position('DNP' IN d.comment) > 0, false) AS dim_did_not_play,
       coalesce(position('DND' IN d.comment) > 0, false) AS dim_did_not_dress,
       coalesce(position('NWT' IN d.comment) > 0, false) AS dim_not_with_team,
       CASE WHEN d.min IS NULL THEN NULL
            WHEN NOT regexp_full_match(trim(split_part(d.min, ':', 1), ' '), '[0-9]+') THEN NULL
            WHEN position(':' IN d.min) = 0 THEN CAST(CAST(trim(d.min, ' ') AS DOUBLE) AS FLOAT)
            WHEN NOT regexp_full_match(trim(split_part(d.min, ':', 2), ' '), '[0-9]+') THEN NULL
            ELSE CAST(CAST(trim(split_part(d.min, ':', 1), ' ') AS DOUBLE)
                      + CAST(trim(split_part(d.min, ':', 2), ' ') AS DOUBLE) / 60.0 AS FLOAT) END AS m_minutes,
       d.fgm AS m_fgm,
       d.fga AS m_fga,
       d.fg3m AS m_fg3m,
       d.fg3a AS m_fg3a,
       d.ftm AS m_ftm,
       d.fta AS m_fta,
       d.oreb AS m_oreb,
       d.dreb AS m_dreb,
       d.reb AS m_reb,
       d.ast AS m_ast,
       d.stl AS m_stl,
       d.blk AS m_blk,
       d."TO" AS m_turnovers,
       d.pf AS m_pf,
       d.pts AS m_pts,
       d.plus_minus AS m_plus_minus
FROM d JOIN games g ON g.game_id = d.game_id
