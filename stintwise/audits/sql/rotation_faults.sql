SELECT game_id, team_id, min(start_tenths) AS first_fault_tenths,
       sum(end_tenths - start_tenths)::BIGINT AS faulty_tenths,
       min(player_count) AS fewest_players, max(player_count) AS most_players
FROM lineup_segments
WHERE player_count <> 5
GROUP BY game_id, team_id
