WITH final_scores AS (
    SELECT * FROM team_box_feed
    QUALIFY row_number() OVER (PARTITION BY game_id, side ORDER BY fetched_at DESC) = 1
)
SELECT home.game_id::BIGINT AS game_id, home.team_id AS home_team_id,
       away.team_id AS away_team_id, home.points AS home_score, away.points AS away_score
FROM final_scores home
JOIN final_scores away ON away.game_id = home.game_id
WHERE home.side = 0 AND away.side = 1
