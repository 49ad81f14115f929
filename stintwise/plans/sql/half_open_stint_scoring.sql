SELECT game_id, team_id, start_tenths, lineup_hash, count(action_id) AS actions,
       coalesce(sum(if(event_team_id = team_id, points, 0)), 0)::BIGINT AS points_scored,
       coalesce(sum(if(event_team_id = team_id, 0, points)), 0)::BIGINT AS points_allowed
FROM lineup_stints
LEFT JOIN held_actions USING (game_id, team_id, start_tenths, lineup_hash)
GROUP BY ALL
