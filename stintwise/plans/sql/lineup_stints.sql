WITH sound_games AS (
    SELECT game_id FROM lineup_segments GROUP BY game_id
    HAVING count(DISTINCT team_id) = 2 AND bool_and(player_count = 5)
)
SELECT s.game_id, team_id, start_tenths, end_tenths,
       opening.action_id AS start_num, closing.action_id AS end_num,
       (end_tenths - start_tenths + 5) // 10 AS duration_secs,
       members[1] AS player1_id, members[2] AS player2_id, members[3] AS player3_id,
       members[4] AS player4_id, members[5] AS player5_id,
       array_to_string(members, '-') AS lineup_hash
FROM segment_members s
JOIN sound_games USING (game_id)
JOIN nearest_actions opening
    ON opening.game_id = s.game_id AND opening.boundary_tenths = start_tenths
JOIN nearest_actions closing
    ON closing.game_id = s.game_id AND closing.boundary_tenths = end_tenths
WHERE opening.action_id IS NOT NULL
