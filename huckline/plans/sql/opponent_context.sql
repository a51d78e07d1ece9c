-- Each team-game row of the current summaries paired with the other row of its game.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id
                   ORDER BY fetched_at DESC, game.status_id DESC NULLS LAST,
                            game.update_timestamp DESC NULLS LAST) AS rn
                 FROM game_summaries) WHERE rn = 1),
rows AS (
  SELECT game.ext_game_id AS g, tsgHome.teamSeasonId AS team, game.score_home AS score FROM cur
  UNION ALL
  SELECT game.ext_game_id, tsgAway.teamSeasonId, game.score_away FROM cur)
SELECT a.g AS game_ext_id, a.team AS teamSeasonId, b.team AS opponent_team_season_id,
       a.score, b.score AS opponent_score, coalesce(a.score > b.score, false) AS is_win
FROM rows a JOIN rows b ON a.g = b.g AND a.team <> b.team
