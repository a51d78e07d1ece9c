-- Seven rates per side of each current summary; null unless the denominator is positive.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id
                   ORDER BY fetched_at DESC, game.status_id DESC NULLS LAST,
                            game.update_timestamp DESC NULLS LAST) AS rn
                 FROM game_summaries) WHERE rn = 1),
sides AS (SELECT game_id, unnest([tsgHome, tsgAway]) AS t FROM cur)
SELECT game_id, t.teamSeasonId AS team_season_id,
  CASE WHEN t.completionsDenom > 0 THEN t.completionsNumer::DOUBLE / t.completionsDenom END AS completion_rate,
  CASE WHEN t.hucksDenom > 0 THEN t.hucksNumer::DOUBLE / t.hucksDenom END AS huck_rate,
  CASE WHEN t.oLinePoints > 0 THEN t.oLineScores::DOUBLE / t.oLinePoints END AS hold_rate,
  CASE WHEN t.dLinePoints > 0 THEN t.dLineScores::DOUBLE / t.dLinePoints END AS break_rate_points,
  CASE WHEN t.oLinePossessions > 0 THEN t.oLineScores::DOUBLE / t.oLinePossessions END AS o_conversion,
  CASE WHEN t.dLinePossessions > 0 THEN t.dLineScores::DOUBLE / t.dLinePossessions END AS d_conversion,
  CASE WHEN t.redZonePossessions > 0 THEN t.redZoneScores::DOUBLE / t.redZonePossessions END AS red_zone_conversion
FROM sides
