SELECT origin, game_id, lineup_hash, count(*) AS num_teams,
       string_agg(team_id, ',' ORDER BY team_id) AS team_ids
FROM (SELECT 'csv' AS origin, game_id, lineup_hash, team_id FROM imported_stints
      UNION
      SELECT 'rotations', game_id, lineup_hash, team_id FROM lineup_segments WHERE player_count = 5)
GROUP BY origin, game_id, lineup_hash
HAVING num_teams > 1
