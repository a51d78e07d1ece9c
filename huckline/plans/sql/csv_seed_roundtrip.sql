-- The distinct player ids of the seed.
SELECT DISTINCT playerID AS ext_player_id FROM season_players
