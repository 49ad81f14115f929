SELECT lineup_hash, team_id, count(DISTINCT game_id) AS games, count(*) AS segments,
       sum(end_tenths - start_tenths)::BIGINT AS total_tenths
FROM lineup_segments
WHERE player_count = 5
GROUP BY lineup_hash, team_id
