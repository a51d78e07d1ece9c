-- Plus-minus, completion rate and total yards of each player's latest published line.
SELECT game_id, player.playerID AS player_id,
       assists + goals + blocks - throwaways - drops AS plus_minus,
       CASE WHEN throwAttempts > 0 THEN (throwAttempts - throwaways)::DOUBLE / throwAttempts END AS completion_perc,
       yardsThrown + yardsReceived AS total_yards
FROM (SELECT *, row_number() OVER (PARTITION BY game_id, player.playerID ORDER BY fetched_at DESC) AS rn
      FROM league_stat_lines WHERE player.playerID IS NOT NULL)
WHERE rn = 1
