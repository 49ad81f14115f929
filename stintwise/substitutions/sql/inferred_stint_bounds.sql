-- The times and action bounds of the inferred stints. Who is in them is a judgement, not a query.
WITH timed AS (
    SELECT game_id, action_id, team_id, period, action_type, tenths_into_game AS tenths
    FROM current_actions JOIN game_clock USING (game_id, action_id)
    WHERE tenths IS NOT NULL
), periods AS (
    SELECT DISTINCT game_id, period,
           if(period <= 4, 7200, 3000) * (period::BIGINT - 4) + 28800 AS ends,
           ends - if(period <= 4, 7200, 3000) AS begins
    FROM timed
), squads AS (
    SELECT game_id::BIGINT AS game_id, team_id FROM player_box_feed
    GROUP BY ALL HAVING count(DISTINCT person_id) >= 5
), cuts AS (
    SELECT DISTINCT p.game_id, s.team_id, p.period,
           unnest([begins, coalesce(tenths, begins), ends]) AS cut
    FROM periods p
    JOIN squads s USING (game_id)
    LEFT JOIN timed t ON t.game_id = p.game_id AND t.team_id = s.team_id
        AND action_type = 'Substitution' AND tenths > begins AND tenths < ends
), matched AS (
    SELECT c.*, arg_min(action_id, (abs(tenths - cut), action_id)) AS nearest
    FROM cuts c JOIN timed USING (game_id)
    GROUP BY ALL
)
SELECT game_id, team_id, period, cut AS start_tenths, lead(cut) OVER in_order AS end_tenths,
       nearest AS start_num, lead(nearest) OVER in_order AS end_num,
       (end_tenths - cut + 5) // 10 AS duration_secs
FROM matched
WINDOW in_order AS (PARTITION BY game_id, team_id, period ORDER BY cut)
QUALIFY end_tenths IS NOT NULL
