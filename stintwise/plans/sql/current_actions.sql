SELECT game_id, action_id, period_num AS period, clock, person_id AS player_id,
       player_name_i AS player_name, team_id, description, action_type,
       sub_type AS action_subtype, shot_value, shot_result
FROM newest_deliveries
