-- Every landing as one game row, two team-total rows and one row per roster entry.
SELECT game_id, fetched_at, 'game' AS kind, game.id AS id, NULL::BIGINT AS team_season_id, NULL::BIGINT AS player_id
FROM game_summaries
UNION ALL
SELECT game_id, fetched_at, 'totals', t.id, t.teamSeasonId, NULL::BIGINT
FROM (SELECT game_id, fetched_at, unnest([tsgHome, tsgAway]) AS t FROM game_summaries)
UNION ALL
SELECT game_id, fetched_at, 'roster', r.id, r.team_season_id, r.player_id
FROM (SELECT game_id, fetched_at,
             unnest(list_concat(coalesce(rostersHome, []), coalesce(rostersAway, []))) AS r
      FROM game_summaries)
