SELECT season, season_type, game_date, count(*) AS games,
       sum(action_rows)::BIGINT AS action_rows, sum(stint_rows)::BIGINT AS stint_rows,
       coalesce(sum(scored), 0)::BIGINT AS points_scored,
       coalesce(sum(shots), 0)::BIGINT AS possessions
FROM game_outcomes
JOIN scheduled_games USING (game_id)
LEFT JOIN (SELECT game_id, sum(points_scored) AS scored, sum(possessions) AS shots
           FROM lineup_stint_stats GROUP BY game_id) USING (game_id)
WHERE status = 'loaded'
GROUP BY season, season_type, game_date
