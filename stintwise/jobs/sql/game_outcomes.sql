-- What a store holds for each known game once all of them have been offered to it.
SELECT v.game_id, if(accepted, 'loaded', 'rejected') AS status, reason,
       coalesce(action_rows, 0) AS action_rows, coalesce(stint_rows, 0) AS stint_rows,
       coalesce(stint_seconds, 0)::BIGINT AS stint_seconds,
       coalesce(made_points, 0)::BIGINT AS made_points,
       coalesce(description_chars, 0)::BIGINT AS description_chars
FROM validate_games v
LEFT JOIN (SELECT game_id, count(*) AS action_rows, sum(points) AS made_points,
                  sum(length(description)) AS description_chars
           FROM scored_actions GROUP BY game_id) a ON a.game_id = v.game_id AND accepted
LEFT JOIN (SELECT game_id, count(*) AS stint_rows, sum(duration_secs) AS stint_seconds
           FROM lineup_stints GROUP BY game_id) s ON s.game_id = v.game_id AND accepted
