SELECT g.game_id, season, array_to_string(home.starters, '-') AS home_lineup,
       array_to_string(away.starters, '-') AS away_lineup, home_score > away_score AS home_won
FROM games_from_box_scores g
JOIN scheduled_games USING (game_id)
JOIN rotation_starters home ON home.game_id = g.game_id AND home.team_id = home_team_id
JOIN rotation_starters away ON away.game_id = g.game_id AND away.team_id = away_team_id
WHERE home_score <> away_score AND len(home.starters) = 5 AND len(away.starters) = 5
