WITH sides AS (
    SELECT game_id::BIGINT AS game_id, team_id FROM player_box_feed
    UNION SELECT game_id::BIGINT, team_id FROM rotation_feed
)
SELECT game_id, team_id,
       coalesce(array_to_string(b.starters, '-'), '') AS box_starters,
       coalesce(len(b.starters), 0)::INT AS box_count,
       coalesce(array_to_string(r.starters, '-'), '') AS rotation_starters,
       coalesce(len(r.starters), 0)::INT AS rotation_count,
       coalesce(b.starters = r.starters, false) AS agree
FROM sides
LEFT JOIN box_score_starters b USING (game_id, team_id)
LEFT JOIN rotation_starters r USING (game_id, team_id)
