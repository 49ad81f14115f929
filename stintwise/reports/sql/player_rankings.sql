SELECT player_id, team_id,
       row_number() OVER (ORDER BY plus_minus_per_48min DESC, player_id, team_id) AS rank_no,
       player_name, position, total_minutes, on_court_plus_minus, avg_net_rating,
       plus_minus_per_48min
FROM player_impact_stats
WHERE total_minutes >= 30
