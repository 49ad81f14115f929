SELECT game_id::BIGINT AS game_id, team_id, list(DISTINCT person_id ORDER BY person_id) AS starters
FROM player_box_feed
WHERE start_position <> ''
GROUP BY ALL
