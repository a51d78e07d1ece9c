-- Per game the summary fields of its latest landing.
SELECT game_id, fetched_at, game.status_id AS status_id, game.score_home AS score_home,
       game.score_away AS score_away
FROM (SELECT *, row_number() OVER (PARTITION BY game_id
               ORDER BY fetched_at DESC, game.status_id DESC NULLS LAST,
                        game.update_timestamp DESC NULLS LAST) AS rn
      FROM game_summaries)
WHERE rn = 1
