WITH shots AS (
    SELECT game_id, action_id, team_id AS shooting_team_id
    FROM current_actions
    WHERE action_type IN ('Made Shot', 'Missed Shot', 'Free Throw')
), plays AS (
    SELECT lineup_hash, team_id, shooting_team_id,
           if(event_context = 'offense', action_type, NULL) AS play
    FROM stint_events e
    ASOF LEFT JOIN shots s ON e.game_id = s.game_id AND e.action_id > s.action_id
), counted AS (
    SELECT lineup_hash, team_id,
           count(*) FILTER (play IN ('Made Shot', 'Missed Shot')) AS field_goal_attempts,
           count(*) FILTER (play = 'Free Throw') AS free_throw_attempts,
           count(*) FILTER (play = 'Rebound' AND shooting_team_id = team_id) AS offensive_rebounds,
           count(*) FILTER (play = 'Turnover') AS turnovers,
           10 * (field_goal_attempts - offensive_rebounds + turnovers) + 4 * free_throw_attempts
               AS tenths
    FROM plays
    GROUP BY lineup_hash, team_id
)
SELECT counted.* EXCLUDE (tenths), tenths / 10 AS possessions, total_points_scored AS points_scored,
       round(100000 * total_points_scored / if(tenths > 0, tenths, NULL))::BIGINT / 100
           AS offensive_rating
FROM counted
JOIN lineup_aggregated_stats USING (lineup_hash, team_id)
