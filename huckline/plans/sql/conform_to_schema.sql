-- Schedule rows cast to the fixed schedule schema; bad values become null.
SELECT gameID, awayTeamID, homeTeamID, status,
       CASE WHEN regexp_full_match(regexp_extract(week, '^week-(.*)$', 1), '[0-9]+')
            THEN TRY_CAST(regexp_extract(week, '^week-(.*)$', 1) AS INTEGER) END AS week_no,
       startTimestamp AS start_utc, TRY_CAST(awayScore AS INTEGER) AS away_score,
       TRY_CAST(homeScore AS INTEGER) AS home_score
FROM season_games
