SELECT if(grouping(team_id) = 1, 'all', 'team') AS scope, team_id, count(*) AS stints,
       count(DISTINCT team_id) AS teams, count(DISTINCT game_id) AS games,
       count(DISTINCT lineup_hash) AS lineups,
       count(*) FILTER (duration_secs = 0) AS zero_second_stints,
       count(*) FILTER (start_num > end_num) AS reversed_stints
FROM lineup_stints
GROUP BY ROLLUP (team_id)
HAVING stints > 0
