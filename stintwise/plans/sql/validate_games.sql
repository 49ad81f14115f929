WITH known AS (
    SELECT game_id FROM scheduled_games UNION SELECT game_id FROM current_actions
), acting AS (
    SELECT game_id, list(DISTINCT team_id ORDER BY team_id) AS teams
    FROM current_actions WHERE team_id <> 0 GROUP BY game_id
), rotating AS (
    SELECT game_id, list(DISTINCT team_id ORDER BY team_id) AS teams,
           bool_or(player_count <> 5) AS misfilled
    FROM lineup_segments GROUP BY game_id
), judged AS (
    SELECT game_id, coalesce(len(acting.teams), 0)::INT AS team_count,
           CASE WHEN game_id NOT IN (SELECT game_id FROM game_clock
                                     WHERE tenths_into_game IS NOT NULL) THEN 'no_actions'
                WHEN len(acting.teams) IS DISTINCT FROM 2 THEN 'team_count'
                WHEN rotating.teams IS DISTINCT FROM acting.teams THEN 'no_rotation'
                WHEN misfilled THEN 'lineup_size'
                WHEN game_id NOT IN (SELECT game_id FROM games_from_box_scores) THEN 'no_box_score'
           END AS reason
    FROM known LEFT JOIN acting USING (game_id) LEFT JOIN rotating USING (game_id)
)
SELECT game_id, team_count, reason IS NULL AS accepted, reason FROM judged
