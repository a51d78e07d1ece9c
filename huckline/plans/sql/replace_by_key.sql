-- Every team-season after its latest season's rows replaced the stored ones.
SELECT teamID, year, wins, losses, ties FROM season_teams
