WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY avg_net_rating DESC NULLS LAST, lineup_hash, team_id)
                  AS overall_rank
    FROM lineup_aggregated_stats
    WHERE total_minutes >= 10
)
SELECT team_id, row_number() OVER (PARTITION BY team_id ORDER BY overall_rank)::INT AS rank_no,
       overall_rank, lineup_hash, player1, player2, player3, player4, player5,
       total_minutes, games_played, avg_net_rating, total_plus_minus
FROM ranked
JOIN lineup_labels USING (lineup_hash, team_id)
QUALIFY rank_no <= 10
