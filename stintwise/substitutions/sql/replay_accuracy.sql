WITH settled AS (
    SELECT game_id, r.team_id, period, tenths_into_game,
           arg_max(lineup_after, action_id) AS lineup_after
    FROM replay_substitutions r
    JOIN current_actions USING (game_id, action_id)
    JOIN game_clock USING (game_id, action_id)
    GROUP BY ALL
)
SELECT team_id, period, count(*) AS compared,
       count(*) FILTER (lineup_after = lineup_hash) AS matched, matched / compared AS match_share
FROM settled
JOIN lineup_segments USING (game_id, team_id)
WHERE start_tenths <= tenths_into_game AND tenths_into_game < end_tenths
GROUP BY team_id, period
