SELECT * EXCLUDE (description_chars)
FROM game_outcomes
WHERE game_id IN (SELECT game_id FROM current_actions)
