-- Games whose id date lies in the 14 days up to the schedule's last game date.
WITH g AS (SELECT DISTINCT gameID AS game_id,
                  try_strptime(substr(gameID, 1, 10), '%Y-%m-%d')::DATE AS game_date
           FROM season_games),
     a AS (SELECT max(game_date) + 1 AS as_of FROM g)
SELECT game_id, game_date FROM g, a
WHERE game_date BETWEEN a.as_of - 14 AND a.as_of - 1
