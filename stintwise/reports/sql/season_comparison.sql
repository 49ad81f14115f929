WITH seasons AS (
    SELECT team_id, season, count(DISTINCT game_id) AS games, list(DISTINCT lineup_hash) AS used,
           round(10000 * sum(plus_minus) / nullif(sum(possessions), 0))::BIGINT AS net
    FROM lineup_stint_stats JOIN scheduled_games USING (game_id)
    GROUP BY team_id, season
), paired AS (
    SELECT *, lag(season) OVER history AS previous_season, lag(used) OVER history AS used_before,
           lag(net) OVER history AS net_before
    FROM seasons
    WINDOW history AS (PARTITION BY team_id ORDER BY season)
)
SELECT team_id, season, games, len(used) AS lineups, net / 100 AS net_rating, previous_season,
       coalesce(len(list_intersect(used, used_before)), 0) AS returning_lineups,
       (net - net_before) / 100 AS net_rating_change
FROM paired
