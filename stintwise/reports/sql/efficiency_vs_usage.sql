SELECT lineup_hash, team_id, count(DISTINCT game_id) AS games_played,
       round(100 * sum(duration_secs) / 60)::BIGINT / 100 AS total_minutes,
       round(10000 * sum(plus_minus) / nullif(sum(possessions), 0))::BIGINT / 100 AS avg_net_rating
FROM lineup_stint_stats
JOIN scheduled_games USING (game_id)
WHERE season = '2024-25'
GROUP BY lineup_hash, team_id
HAVING total_minutes >= 10
