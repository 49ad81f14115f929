WITH shared_points AS (
    SELECT a.game_id, a.start_tenths AS a_start, b.start_tenths AS b_start,
           sum(a.points) FILTER (a.event_team_id = a.team_id) AS points_a,
           sum(a.points) FILTER (a.event_team_id = b.team_id) AS points_b
    FROM held_actions a
    JOIN held_actions b
        ON b.game_id = a.game_id AND b.action_id = a.action_id AND a.team_id < b.team_id
    GROUP BY ALL
)
SELECT a.game_id, greatest(a.start_tenths, b.start_tenths) AS start_tenths,
       least(a.end_tenths, b.end_tenths) - greatest(a.start_tenths, b.start_tenths)
           AS length_tenths,
       a.team_id AS team_a_id, a.lineup_hash AS lineup_a,
       b.team_id AS team_b_id, b.lineup_hash AS lineup_b,
       coalesce(points_a, 0)::BIGINT AS points_a, coalesce(points_b, 0)::BIGINT AS points_b
FROM lineup_stints a
JOIN lineup_stints b
    ON b.game_id = a.game_id AND a.team_id < b.team_id
   AND a.start_tenths < b.end_tenths AND b.start_tenths < a.end_tenths
LEFT JOIN shared_points p
    ON p.game_id = a.game_id AND a_start = a.start_tenths AND b_start = b.start_tenths
