WITH summed AS (
    SELECT player_id, team_id,
           count(DISTINCT game_id) AS games, count(*) AS stints, sum(duration_secs)::BIGINT AS secs,
           sum(points_scored)::BIGINT AS scored, sum(points_allowed)::BIGINT AS allowed,
           sum(plus_minus)::BIGINT AS net, nullif(sum(possessions), 0) AS shots
    FROM player_stints JOIN validate_games USING (game_id)
    WHERE accepted
    GROUP BY ALL
)
SELECT player_id, team_id, full_name AS team_name, player_name, position,
       games AS games_played, stints AS stints_played, secs AS total_seconds,
       round(100 * secs / 60)::BIGINT / 100 AS total_minutes,
       scored AS on_court_points_scored, allowed AS on_court_points_allowed,
       net AS on_court_plus_minus,
       round(100 * net / stints)::BIGINT / 100 AS avg_plus_minus_per_stint,
       round(10000 * scored / shots)::BIGINT / 100 AS avg_offensive_rating,
       round(10000 * allowed / shots)::BIGINT / 100 AS avg_defensive_rating,
       round(10000 * net / shots)::BIGINT / 100 AS avg_net_rating,
       round(288000 * net / nullif(secs, 0))::BIGINT / 100 AS plus_minus_per_48min
FROM summed
JOIN clean_profiles USING (player_id)
LEFT JOIN team_list ON id = team_id
