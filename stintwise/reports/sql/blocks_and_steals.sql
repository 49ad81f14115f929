SELECT player_id, team_id, count(*) AS untyped_actions,
       count(*) FILTER (description LIKE '%STEAL%') AS steals,
       count(*) FILTER (description LIKE '%BLOCK%') AS blocks,
       count(*) - count(*) FILTER (regexp_matches(description, 'STEAL|BLOCK')) AS other_actions
FROM current_actions
WHERE action_type = '' AND player_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY player_id, team_id
