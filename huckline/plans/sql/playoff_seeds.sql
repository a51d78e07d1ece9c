-- Top two rated teams of each division with two or more rated teams, latest season.
WITH r AS (SELECT teamID, year, arg_max(aec, (published_at, aec)) AS rating
           FROM team_ratings GROUP BY ALL),
     cur AS (SELECT * FROM r WHERE year = (SELECT max(year) FROM r)),
     div AS (SELECT teamID, year, first(division.divisionID) AS division_id FROM season_teams GROUP BY ALL),
     rated AS (SELECT cur.teamID, cur.year, division_id, rating
               FROM cur JOIN div USING (teamID, year)
               WHERE division_id IS NOT NULL AND rating IS NOT NULL),
     seeded AS (SELECT *, row_number() OVER (PARTITION BY year, division_id ORDER BY rating DESC, teamID) AS seed,
                       count(*) OVER (PARTITION BY year, division_id) AS n FROM rated)
SELECT division_id, seed::INT AS seed, teamID AS team_id, rating FROM seeded WHERE n >= 2 AND seed <= 2
