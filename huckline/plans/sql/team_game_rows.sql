-- Home and away team totals of each current summary, with score, score times and slug.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id
                   ORDER BY fetched_at DESC, game.status_id DESC NULLS LAST,
                            game.update_timestamp DESC NULLS LAST) AS rn
                 FROM game_summaries) WHERE rn = 1),
sides AS (
  SELECT game.ext_game_id AS game_ext_id, tsgHome AS t, game.score_home AS score,
         game.score_times_home AS st, game.team_season_home.team.ext_team_id AS ext_team_id FROM cur
  UNION ALL
  SELECT game.ext_game_id, tsgAway, game.score_away, game.score_times_away,
         game.team_season_away.team.ext_team_id FROM cur)
SELECT game_ext_id, t.isHome AS isHome, t.teamSeasonId AS teamSeasonId, ext_team_id, score,
       CAST(st AS VARCHAR) AS score_times,
       t.completionsNumer AS completionsNumer, t.completionsDenom AS completionsDenom,
       t.hucksNumer AS hucksNumer, t.hucksDenom AS hucksDenom, t.blocks AS blocks,
       t.turnovers AS turnovers, t.oLineScores AS oLineScores, t.oLinePoints AS oLinePoints,
       t.oLinePossessions AS oLinePossessions, t.dLineScores AS dLineScores,
       t.dLinePoints AS dLinePoints, t.dLinePossessions AS dLinePossessions
FROM sides
