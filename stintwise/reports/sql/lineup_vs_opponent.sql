SELECT lineup_hash, team_id, opponent_id, count(DISTINCT game_id) AS games,
       sum(duration_secs)::BIGINT AS total_seconds, sum(points_scored)::BIGINT AS points_scored,
       sum(points_allowed)::BIGINT AS points_allowed, sum(s.possessions)::BIGINT AS possessions,
       round(10000 * sum(plus_minus) / nullif(sum(s.possessions), 0))::BIGINT / 100 AS net_rating
FROM lineup_stint_stats s
JOIN game_opponents USING (game_id, team_id)
GROUP BY ALL
