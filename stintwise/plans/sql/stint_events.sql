SELECT s.game_id, s.team_id, start_tenths, a.action_id, lineup_hash, period, seconds_into_game,
       a.team_id AS event_team_id, action_type, shot_value, shot_result,
       if(a.team_id = s.team_id, 'offense', 'defense') AS event_context
FROM lineup_stints s
JOIN current_actions a ON a.game_id = s.game_id AND a.action_id BETWEEN start_num AND end_num
JOIN game_clock c ON c.game_id = a.game_id AND c.action_id = a.action_id
