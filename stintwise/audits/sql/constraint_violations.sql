SELECT 'action_game' AS check_name, count(*) AS bad_rows, count(DISTINCT game_id) AS bad_values
FROM current_actions WHERE game_id NOT IN (SELECT game_id FROM games_from_box_scores)
UNION ALL
SELECT 'action_team', count(*), count(DISTINCT team_id)
FROM current_actions WHERE team_id <> 0 AND team_id NOT IN (SELECT id FROM team_list)
UNION ALL
SELECT 'action_player', count(*), count(DISTINCT player_id)
FROM current_actions
WHERE player_id <> 0 AND player_id NOT BETWEEN 1610612000 AND 1610613000
  AND player_id NOT IN (SELECT player_id FROM clean_profiles)
UNION ALL
SELECT 'action_clock', count(*), count(DISTINCT clock)
FROM current_actions WHERE length(clock) > 15
UNION ALL
SELECT 'action_description', count(*), count(DISTINCT description)
FROM current_actions WHERE length(description) > 200
UNION ALL
SELECT 'game_home_team', count(*), count(DISTINCT home_team_id)
FROM games_from_box_scores WHERE home_team_id NOT IN (SELECT id FROM team_list)
UNION ALL
SELECT 'game_away_team', count(*), count(DISTINCT away_team_id)
FROM games_from_box_scores WHERE away_team_id NOT IN (SELECT id FROM team_list)
UNION ALL
SELECT 'player_name', count(*), count(DISTINCT player_name)
FROM clean_profiles WHERE length(player_name) > 80
