SELECT position, count(*) AS player_rows,
       sum(round(100 * plus_minus_per_48min)) / (100 * count(plus_minus_per_48min))
           AS impact_per_48,
       sum(round(100 * avg_net_rating)) / (100 * count(avg_net_rating)) AS net_rating,
       sum(round(100 * total_minutes)) / 100 AS total_minutes
FROM player_impact_stats
GROUP BY position
