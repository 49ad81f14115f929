SELECT row_number() OVER (ORDER BY total_plus_minus DESC, lineup_hash, team_id)::INT AS rank_no,
       lineup_hash, team_id, full_name AS team_name, total_minutes, total_plus_minus
FROM lineup_aggregated_stats
LEFT JOIN team_list ON id = team_id
QUALIFY rank_no <= 15
