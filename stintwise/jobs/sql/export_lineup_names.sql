SELECT row_number() OVER (ORDER BY total_minutes DESC, lineup_hash, team_id)::INT AS rank_no,
       lineup_hash, team_id, total_minutes, player1, player2, player3, player4, player5
FROM lineup_aggregated_stats
JOIN lineup_labels USING (lineup_hash, team_id)
QUALIFY rank_no <= 15
