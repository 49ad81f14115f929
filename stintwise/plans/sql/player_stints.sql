SELECT game_id, team_id, start_tenths,
       unnest([player1_id, player2_id, player3_id, player4_id, player5_id]) AS player_id,
       duration_secs, points_scored, points_allowed, plus_minus, possessions
FROM lineup_stint_stats
