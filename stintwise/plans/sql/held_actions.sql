WITH marked AS (
    SELECT *, start_tenths = max(start_tenths) OVER (PARTITION BY game_id, team_id) AS is_last
    FROM lineup_stints
)
SELECT s.game_id, s.team_id, start_tenths, lineup_hash, action_id, a.team_id AS event_team_id,
       a.player_id AS actor_id, action_type, points
FROM marked s
JOIN scored_actions a
    ON a.game_id = s.game_id AND action_id >= start_num AND (action_id < end_num OR is_last)
