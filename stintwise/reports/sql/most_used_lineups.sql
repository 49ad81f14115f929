SELECT row_number() OVER (ORDER BY total_minutes DESC, lineup_hash, team_id)::INT AS rank_no,
       lineup_hash, team_id, total_minutes, total_plus_minus,
       avg_offensive_rating, avg_defensive_rating, avg_net_rating
FROM lineup_aggregated_stats
WHERE total_minutes > 5
QUALIFY rank_no <= 10
