SELECT *
FROM lineup_stint_stats
WHERE possessions > 0
ORDER BY md5(concat_ws('/', game_id, team_id, start_tenths))
LIMIT 10
