WITH boundaries AS (
    SELECT DISTINCT game_id, unnest([start_tenths, end_tenths]) AS boundary_tenths
    FROM lineup_segments
)
SELECT game_id, boundary_tenths, action_id, tenths_into_game - boundary_tenths AS offset_tenths
FROM boundaries
LEFT JOIN (SELECT * FROM game_clock WHERE tenths_into_game IS NOT NULL) USING (game_id)
QUALIFY row_number() OVER (PARTITION BY game_id, boundary_tenths
                           ORDER BY abs(offset_tenths), action_id) = 1
