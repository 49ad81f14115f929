SELECT game_id, own.team_id, other.team_id AS opponent_id
FROM (SELECT DISTINCT game_id, team_id FROM lineup_stints) own
JOIN (SELECT DISTINCT game_id, team_id FROM lineup_stints) other USING (game_id)
WHERE own.team_id <> other.team_id
