SELECT row_number() OVER (ORDER BY avg_net_rating DESC NULLS LAST, lineup_hash, team_id)::INT
           AS rank_no,
       lineup_hash, team_id, total_minutes, total_plus_minus, avg_net_rating
FROM lineup_aggregated_stats
WHERE total_minutes >= 20
QUALIFY rank_no <= 10
