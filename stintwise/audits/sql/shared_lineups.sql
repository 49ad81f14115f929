SELECT lineup_hash, count(DISTINCT team_id) AS num_teams,
       array_to_string(list(DISTINCT team_id ORDER BY team_id), ',') AS team_ids,
       count(DISTINCT game_id) AS games, count(*) AS stints
FROM (SELECT game_id, lineup_hash, team_id FROM imported_stints
      UNION ALL
      SELECT game_id, lineup_hash, team_id FROM lineup_stints)
GROUP BY lineup_hash
HAVING num_teams > 1
