SELECT game_id, team_id, list(DISTINCT player_id ORDER BY player_id) AS starters
FROM played_spells
WHERE in_tenths = 0
GROUP BY game_id, team_id
