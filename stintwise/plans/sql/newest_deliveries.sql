SELECT * REPLACE (game_id::BIGINT AS game_id)
FROM action_feed
QUALIFY row_number() OVER (PARTITION BY game_id, action_id ORDER BY fetched_at DESC) = 1
