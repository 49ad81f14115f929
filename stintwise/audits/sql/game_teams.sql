SELECT game_id, count(DISTINCT nullif(team_id, 0))::INT AS team_count,
       array_to_string(list_sort(list_distinct(list(nullif(team_id, 0)))), ',') AS team_ids
FROM current_actions
GROUP BY game_id
