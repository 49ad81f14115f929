WITH by_season AS (
    SELECT NULL::VARCHAR AS filter_season, * FROM lineup_stint_stats
    UNION ALL
    SELECT season, s.* FROM lineup_stint_stats s JOIN scheduled_games USING (game_id)
), sliced AS (
    SELECT unnest([team_id, NULL]) AS filter_team_id, * FROM by_season
), lineups AS (
    SELECT filter_season, filter_team_id, lineup_hash, team_id,
           count(DISTINCT game_id) AS games_played,
           round(100 * sum(duration_secs) / 60)::BIGINT / 100 AS total_minutes,
           sum(plus_minus)::BIGINT AS total_plus_minus,
           round(10000 * sum(plus_minus) / nullif(sum(possessions), 0))::BIGINT / 100
               AS avg_net_rating
    FROM sliced
    GROUP BY filter_season, filter_team_id, lineup_hash, team_id
    HAVING games_played >= 2
), entries AS (
    SELECT 'best_lineups' AS board, 10 AS places, avg_net_rating AS measure, *
    FROM lineups WHERE total_minutes >= 20
    UNION ALL SELECT 'most_used_lineups', 10, total_minutes, * FROM lineups WHERE total_minutes > 5
    UNION ALL SELECT 'top_plus_minus', 15, total_plus_minus, * FROM lineups
)
SELECT board, filter_season, filter_team_id,
       row_number() OVER (PARTITION BY board, filter_season, filter_team_id
                          ORDER BY measure DESC NULLS LAST, lineup_hash, team_id)::INT AS rank_no,
       lineup_hash, team_id, games_played, total_minutes, total_plus_minus, avg_net_rating
FROM entries
QUALIFY rank_no <= places
