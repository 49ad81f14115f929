SELECT 'actions' AS feed, action_type AS feed_value, count(*) AS raw_rows,
       count(DISTINCT (game_id, action_id)) AS distinct_rows
FROM action_feed
GROUP BY action_type
UNION ALL
SELECT 'rotations', team_id::TEXT, count(*),
       count(DISTINCT (game_id, person_id, in_time_real, out_time_real))
FROM rotation_feed
GROUP BY team_id
