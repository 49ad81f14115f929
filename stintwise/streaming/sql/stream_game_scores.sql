SELECT game_id, team_id, count(*) AS actions,
       count(*) FILTER (action_type IN ('Made Shot', 'Missed Shot')) AS shot_attempts,
       sum(points)::BIGINT AS points, max(action_id) AS last_action_id
FROM scored_actions
WHERE team_id <> 0
GROUP BY game_id, team_id
