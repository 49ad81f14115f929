SELECT row_number() OVER (ORDER BY avg_net_rating DESC NULLS LAST, player_id, team_id)::INT
           AS rank_no,
       player_id, team_id, player_name, total_minutes, avg_net_rating
FROM player_impact_stats
QUALIFY rank_no <= 10
