SELECT team_id, a.player_id AS player_a_id, b.player_id AS player_b_id,
       count(DISTINCT game_id) AS games, count(*) AS stints,
       sum(a.duration_secs)::BIGINT AS total_seconds, sum(a.plus_minus)::BIGINT AS plus_minus,
       round(10000 * sum(a.plus_minus) / nullif(sum(a.possessions), 0))::BIGINT / 100 AS net_rating
FROM player_stints a
JOIN player_stints b USING (game_id, team_id, start_tenths)
WHERE a.player_id < b.player_id
GROUP BY ALL
