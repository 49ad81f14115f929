WITH looked_up AS (
    SELECT s.*,
           (SELECT arg_min(person_id, a.action_id) FROM newest_deliveries a
            WHERE a.game_id = s.game_id AND a.team_id = s.team_id AND person_id IS NOT NULL
              AND a.player_name = nullif(s.next_name, '')) AS actor_id,
           (SELECT min(player_id) FROM roster_feed r
            WHERE r.team_id = s.team_id AND r.season = g.season
              AND contains(player, nullif(s.next_name, ''))) AS roster_id
    FROM parse_substitutions s
    LEFT JOIN scheduled_games g USING (game_id)
)
SELECT game_id, action_id, team_id, next_name, coalesce(actor_id, roster_id) AS next_id,
       CASE WHEN actor_id IS NOT NULL THEN 'actions'
            WHEN roster_id IS NOT NULL THEN 'roster' ELSE 'none' END AS resolved_by
FROM looked_up
