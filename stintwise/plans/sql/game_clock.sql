WITH countdown AS (
    SELECT game_id, action_id, period::BIGINT AS period,
           CASE WHEN period >= 1 AND regexp_full_match(clock, 'PT\d\dM\d\d\.\d\dS')
                THEN clock[3:4]::BIGINT * 600 + round(clock[6:10]::DECIMAL(6, 2) * 10)::BIGINT
           END AS remaining
    FROM current_actions
), elapsed AS (
    SELECT *, if(period <= 4, 7200 * period, 28800 + 3000 * (period - 4)) - remaining AS tenths
    FROM countdown
)
SELECT game_id, action_id,
       remaining / 10 AS seconds_left_in_period,
       tenths AS tenths_into_game,
       round(tenths / 10)::BIGINT AS seconds_into_game,
       round(if(period <= 4, 28800 - tenths, remaining) / 10)::BIGINT AS seconds_left_in_game
FROM elapsed
