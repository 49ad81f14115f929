SELECT DISTINCT game_id::BIGINT AS game_id, team_id, person_id AS player_id,
       in_time_real::BIGINT AS in_tenths, out_time_real::BIGINT AS out_tenths
FROM rotation_feed
WHERE out_time_real > in_time_real
