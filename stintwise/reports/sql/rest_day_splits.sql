WITH playing_dates AS (
    SELECT DISTINCT unnest([home_team_id, away_team_id]) AS team_id, season, game_date
    FROM games_from_box_scores JOIN scheduled_games USING (game_id)
    WHERE game_date IS NOT NULL
), rested AS (
    SELECT *, game_date - lag(game_date) OVER (PARTITION BY team_id, season ORDER BY game_date) - 1
                  AS rest
    FROM playing_dates
)
SELECT team_id,
       CASE WHEN rest IS NULL THEN 'first' WHEN rest >= 3 THEN '3+' ELSE rest::TEXT END
           AS rest_days,
       count(DISTINCT game_id) AS games, sum(s.plus_minus)::BIGINT AS plus_minus,
       round(10000 * sum(s.plus_minus) / nullif(sum(possessions), 0))::BIGINT / 100 AS net_rating
FROM lineup_stint_stats s
JOIN scheduled_games USING (game_id)
JOIN rested USING (team_id, season, game_date)
GROUP BY ALL
