-- Landed summaries whose status lies in [3, 4): the final ones.
SELECT game_id, fetched_at, game.status_id AS status_id FROM game_summaries
WHERE game.status_id >= 3 AND game.status_id < 4
