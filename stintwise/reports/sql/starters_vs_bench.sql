SELECT team_id,
       len(list_intersect([player1_id, player2_id, player3_id, player4_id, player5_id],
                          coalesce(starters, [])))::INT AS starters_on_court,
       count(*) AS stints, sum(duration_secs)::BIGINT AS total_seconds,
       sum(s.plus_minus)::BIGINT AS plus_minus,
       round(10000 * sum(s.plus_minus) / nullif(sum(possessions), 0))::BIGINT / 100 AS net_rating
FROM lineup_stint_stats s
LEFT JOIN rotation_starters USING (game_id, team_id)
GROUP BY ALL
