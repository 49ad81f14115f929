WITH running AS (
    SELECT game_id, action_id, period,
           coalesce(sum(CASE a.team_id WHEN o.team_id THEN points WHEN opponent_id THEN -points END)
               OVER (PARTITION BY game_id ORDER BY action_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS margin
    FROM scored_actions a JOIN game_opponents o USING (game_id)
    WHERE o.team_id < opponent_id
)
SELECT lineup_hash, team_id, count(DISTINCT game_id) AS games, count(*) AS clutch_actions,
       sum(if(event_team_id = team_id, points, 0))::BIGINT AS points_scored,
       sum(if(event_team_id = opponent_id, points, 0))::BIGINT AS points_allowed,
       points_scored - points_allowed AS plus_minus
FROM held_actions
JOIN game_opponents USING (game_id, team_id)
JOIN running USING (game_id, action_id)
JOIN game_clock USING (game_id, action_id)
WHERE abs(margin) <= 5 AND period >= 4 AND seconds_left_in_period <= 300
GROUP BY lineup_hash, team_id
