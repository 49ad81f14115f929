SELECT game_id, team_id, lineup_hash, abs(home_score - away_score) AS final_margin, game_result,
       minutes_played_in_game, plus_minus_in_game, avg_net_rating_in_game
FROM game_lineup_summary
WHERE final_margin <= 5
