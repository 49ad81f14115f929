SELECT game_id, action_id, team_id, period,
       ltrim(regexp_split_to_array(description, ': | FOR')[2], ' ') AS next_name,
       ltrim(regexp_split_to_array(description, ': | FOR')[3], ' ') AS prev_name,
       player_id AS prev_id
FROM current_actions
WHERE action_type = 'Substitution'
