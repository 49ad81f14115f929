SELECT 'games' AS relation_name, count(*) AS row_count FROM games_from_box_scores
UNION ALL SELECT 'lineup_stint_stats', count(*) FROM lineup_stint_stats
UNION ALL SELECT 'lineup_aggregated_stats', count(*) FROM lineup_aggregated_stats
UNION ALL SELECT 'player_impact_stats', count(*) FROM player_impact_stats
UNION ALL SELECT 'game_lineup_summary', count(*) FROM game_lineup_summary
