SELECT if(grouping(team_id) = 1, 'all', 'team') AS scope, team_id, count(*) AS lineups,
       count(*) FILTER (l.total_minutes >= 10) AS qualified_lineups,
       sum(round(100 * l.total_minutes)) / 100 AS total_minutes,
       sum(l.total_plus_minus)::BIGINT AS total_plus_minus,
       sum(l.games_played)::BIGINT AS games_played,
       sum(round(100 * l.avg_offensive_rating)) / (100 * count(l.avg_offensive_rating))
           AS avg_offensive_rating,
       sum(round(100 * l.avg_defensive_rating)) / (100 * count(l.avg_defensive_rating))
           AS avg_defensive_rating,
       sum(round(100 * l.avg_net_rating)) / (100 * count(l.avg_net_rating))
           AS avg_net_rating,
       if(sum(l.avg_net_rating::DECIMAL(18, 2)) > 0, 'Positive', 'Negative') AS net_rating_sign
FROM lineup_aggregated_stats l
GROUP BY ROLLUP (team_id)
HAVING count(*) > 0
