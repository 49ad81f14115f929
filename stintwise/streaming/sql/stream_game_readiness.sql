WITH first_seen AS (
    SELECT *
    FROM (SELECT game_id, min(fetched_at) AS actions_at FROM action_feed GROUP BY game_id)
    FULL JOIN (SELECT game_id, min(fetched_at) AS rotations_at FROM rotation_feed GROUP BY game_id)
        USING (game_id)
    FULL JOIN (SELECT game_id, min(fetched_at) AS box_at FROM team_box_feed GROUP BY game_id)
        USING (game_id)
)
SELECT game_id::BIGINT AS game_id, actions_at, rotations_at, box_at,
       CASE WHEN actions_at IS NOT NULL AND rotations_at IS NOT NULL AND box_at IS NOT NULL
            THEN greatest(actions_at, rotations_at, box_at) END AS ready_at,
       (epoch_us(ready_at) - epoch_us(least(actions_at, rotations_at, box_at))) // 1000000
           AS wait_seconds
FROM first_seen
