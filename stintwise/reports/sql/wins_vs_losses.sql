SELECT lineup_hash, team_id,
       count(*) FILTER (game_result = 'W') AS games_won,
       count(*) FILTER (game_result = 'L') AS games_lost,
       avg(plus_minus_in_game) FILTER (game_result = 'W') AS avg_plus_minus_in_wins,
       avg(plus_minus_in_game) FILTER (game_result = 'L') AS avg_plus_minus_in_losses
FROM game_lineup_summary
GROUP BY lineup_hash, team_id
