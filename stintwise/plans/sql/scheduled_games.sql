SELECT s.game_id::BIGINT AS game_id, s.game_id AS feed_game_id, max(season) AS season,
       max(season_type) AS season_type, max(game_date) AS game_date
FROM schedule_feed s
GROUP BY s.game_id
