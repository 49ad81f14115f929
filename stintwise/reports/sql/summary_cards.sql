SELECT count(*) AS lineups_used, sum(round(100 * avg_net_rating)) / (100 * count(avg_net_rating))
           AS avg_net_rating,
       (SELECT count(DISTINCT game_id) FROM game_lineup_summary) AS games_analyzed
FROM lineup_aggregated_stats
