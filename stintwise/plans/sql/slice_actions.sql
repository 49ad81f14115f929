SELECT *
FROM current_actions
WHERE period >= 4
  AND game_id IN (SELECT game_id FROM scheduled_games WHERE season = '2024-25')
  AND team_id = (SELECT team_id FROM current_actions WHERE team_id <> 0
                 GROUP BY team_id ORDER BY count(*) DESC, team_id LIMIT 1)
