-- A first load of the keyed schedule: the latest row per game.
SELECT gameID, status, homeScore, awayScore, updateTimestamp
FROM (SELECT *, row_number() OVER (PARTITION BY gameID
               ORDER BY updateTimestamp DESC NULLS LAST, status ASC NULLS LAST) AS rn
      FROM season_games)
WHERE rn = 1
