-- Distinct teammates and opponents per player over games (one row per game and player first,
-- keeping the row with the greatest team id, then abbreviation).
WITH ranked AS (
  SELECT game_id, player_id, team_abbreviation AS abbr,
         ROW_NUMBER() OVER (PARTITION BY game_id, player_id ORDER BY team_id DESC, team_abbreviation DESC NULLS LAST) AS rn
  FROM game_details
), apps AS (SELECT game_id, player_id, abbr FROM ranked WHERE rn = 1),
pairs AS (
  SELECT DISTINCT a.player_id AS p, b.player_id AS q, a.abbr = b.abbr AND a.abbr IS NOT NULL AS same
  FROM apps a JOIN apps b ON a.game_id = b.game_id AND a.player_id <> b.player_id
)
SELECT p.player_id,
       (SELECT COUNT(DISTINCT q) FROM pairs WHERE pairs.p = p.player_id AND same) AS n_teammates,
       (SELECT COUNT(DISTINCT q) FROM pairs WHERE pairs.p = p.player_id AND NOT same) AS n_opponents
FROM (SELECT DISTINCT player_id FROM game_details) p
