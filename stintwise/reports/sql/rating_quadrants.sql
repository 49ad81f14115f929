SELECT lineup_hash, team_id, full_name AS team_name, total_minutes,
       avg_offensive_rating, avg_defensive_rating,
       CASE WHEN avg_offensive_rating > 110 THEN if(avg_defensive_rating < 110, 'both', 'offense')
            WHEN avg_defensive_rating < 110 THEN 'defense'
            WHEN avg_offensive_rating IS NOT NULL THEN 'neither' END AS quadrant
FROM lineup_aggregated_stats
LEFT JOIN team_list ON id = team_id
