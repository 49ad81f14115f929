WITH members AS (
    SELECT game_id, team_id, start_tenths,
           unnest([player1_id, player2_id, player3_id, player4_id, player5_id]) AS player_id
    FROM lineup_stints
), team_actions AS (
    SELECT DISTINCT player_id, team_id, game_id, action_id, points, actor_id = player_id AS own,
           action_type IN ('Made Shot', 'Missed Shot') AS field_goal,
           action_type = 'Free Throw' AS free_throw, action_type = 'Turnover' AS turnover,
           if(field_goal, 100, 0) + if(free_throw, 44, 0) AS shots,
           shots + if(turnover, 100, 0) AS plays
    FROM members
    LEFT JOIN (SELECT * FROM held_actions WHERE event_team_id = team_id)
        USING (game_id, team_id, start_tenths)
)
SELECT player_id, team_id, sum(if(own, t.points, 0))::BIGINT AS points,
       count(*) FILTER (own AND field_goal) AS field_goal_attempts,
       count(*) FILTER (own AND free_throw) AS free_throw_attempts,
       count(*) FILTER (own AND turnover) AS turnovers,
       5000 * sum(if(own, t.points, 0)) / nullif(sum(if(own, shots, 0)), 0) AS true_shooting_pct,
       100 * sum(if(own, plays, 0)) / nullif(sum(plays), 0) AS usage_pct
FROM team_actions t
GROUP BY player_id, team_id
