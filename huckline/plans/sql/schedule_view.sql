-- The whole schedule with team names, winner flags and games per day.
WITH g AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY gameID
                   ORDER BY updateTimestamp DESC NULLS LAST, status ASC NULLS LAST) AS rn
                 FROM (SELECT DISTINCT * FROM season_games)) WHERE rn = 1),
names AS (SELECT teamID, year, first(name) AS name FROM season_teams GROUP BY ALL),
v AS (
  SELECT gameID AS game_id, CAST(startTimestamp AS DATE) AS day, week,
         coalesce(h.name, homeTeamID) AS home_name, coalesce(a.name, awayTeamID) AS away_name,
         coalesce(status = 'Final' AND homeScore > awayScore, false) AS home_won,
         coalesce(status = 'Final' AND awayScore > homeScore, false) AS away_won
  FROM g LEFT JOIN names h ON h.teamID = g.homeTeamID AND h.year = g.season
         LEFT JOIN names a ON a.teamID = g.awayTeamID AND a.year = g.season)
SELECT *, count(*) OVER (PARTITION BY day) AS games_that_day FROM v
