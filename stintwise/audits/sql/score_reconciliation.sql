WITH sides AS (
    SELECT game_id, 'home' AS side, home_team_id AS team_id, home_score AS box_points
    FROM games_from_box_scores
    UNION ALL
    SELECT game_id, 'away', away_team_id, away_score FROM games_from_box_scores
), totals AS (
    SELECT *,
           (SELECT coalesce(sum(points), 0)::BIGINT FROM scored_actions a
            WHERE a.game_id = s.game_id AND a.team_id = s.team_id) AS action_points,
           (SELECT sum(points_scored)::BIGINT FROM lineup_stint_stats l
            WHERE l.game_id = s.game_id AND l.team_id = s.team_id) AS stint_points
    FROM sides s
)
SELECT *, action_points - box_points AS feed_gap, stint_points - action_points AS boundary_gap
FROM totals
