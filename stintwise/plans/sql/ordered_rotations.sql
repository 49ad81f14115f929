SELECT game_id::BIGINT AS game_id, team_id,
       row_number() OVER (PARTITION BY game_id, team_id
                          ORDER BY in_time_real, person_id, out_time_real)::INT AS entry_no,
       person_id AS player_id, in_time_real / 10 AS in_secs, out_time_real / 10 AS out_secs
FROM (SELECT DISTINCT * EXCLUDE (fetched_at) FROM rotation_feed)
