-- Scheduled games of the whole schedule range that have no landed event document.
SELECT DISTINCT gameID AS game_id FROM season_games
WHERE try_strptime(substr(gameID, 1, 10), '%Y-%m-%d') IS NOT NULL
EXCEPT
SELECT game_id FROM game_events
