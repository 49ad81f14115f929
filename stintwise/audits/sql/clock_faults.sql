WITH sequenced AS (
    SELECT *, lag(tenths_into_game IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY action_id)
                  AS previous_tenths
    FROM game_clock
)
SELECT game_id, action_id, if(tenths_into_game IS NULL, 'untimed', 'backwards') AS fault,
       tenths_into_game, previous_tenths
FROM sequenced
WHERE tenths_into_game IS NULL OR tenths_into_game < previous_tenths
