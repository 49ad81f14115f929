SELECT id AS player_id, first_name, last_name,
       id IN (SELECT person_id FROM profile_feed) AS has_profile,
       (SELECT count(DISTINCT game_id) FROM current_actions a WHERE a.player_id = id)
           AS games_with_actions
FROM player_list
WHERE is_active
