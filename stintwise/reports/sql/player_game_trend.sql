SELECT player_id, season, game_date, count(DISTINCT game_id) AS games,
       sum(duration_secs)::BIGINT AS seconds_played, sum(p.plus_minus)::BIGINT AS plus_minus,
       sum(sum(p.plus_minus)) OVER (PARTITION BY player_id, season ORDER BY game_date)::BIGINT
           AS running_plus_minus
FROM player_stints p
JOIN scheduled_games USING (game_id)
WHERE game_date IS NOT NULL
GROUP BY player_id, season, game_date
