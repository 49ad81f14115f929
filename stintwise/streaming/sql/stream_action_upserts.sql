SELECT a.*, fetched_at FROM current_actions a JOIN newest_deliveries USING (game_id, action_id)
