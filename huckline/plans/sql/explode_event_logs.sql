-- One row per event of the current documents of games that have a current summary.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id
                   ORDER BY fetched_at DESC, len(homeEvents) + len(awayEvents) DESC, len(homeEvents) DESC) AS rn
                 FROM game_events) WHERE rn = 1),
summ AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id
                   ORDER BY fetched_at DESC, game.status_id DESC NULLS LAST,
                            game.update_timestamp DESC NULLS LAST) AS rn
                 FROM game_summaries) WHERE rn = 1),
ev AS (SELECT game_id, 'H' AS side, generate_subscripts(homeEvents, 1) - 1 AS ord, unnest(homeEvents) AS e FROM cur
       UNION ALL
       SELECT game_id, 'A' AS side, generate_subscripts(awayEvents, 1) - 1 AS ord, unnest(awayEvents) AS e FROM cur)
SELECT ev.game_id, side, ord::INT AS ord, e.type AS type,
       CASE WHEN side = 'H' THEN s.game.team_season_id_home ELSE s.game.team_season_id_away END AS team_season_id,
       CASE WHEN side = 'H' THEN s.game.team_season_id_away ELSE s.game.team_season_id_home END AS opponent_team_season_id,
       e.thrower AS thrower, e.receiver AS receiver, e.defender AS defender
FROM ev JOIN summ s ON s.game_id = ev.game_id
