SELECT game_id, status, reason, action_rows, stint_rows, stint_seconds
FROM game_outcomes
JOIN scheduled_games USING (game_id)
WHERE season = '2024-25'
