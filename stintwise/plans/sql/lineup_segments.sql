SELECT game_id, team_id, start_tenths, end_tenths, len(members)::INT AS player_count,
       array_to_string(members, '-') AS lineup_hash
FROM segment_members
