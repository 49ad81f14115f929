SELECT team_id,
       count(DISTINCT game_id) FILTER (game_result = 'W') AS wins,
       count(DISTINCT game_id) FILTER (game_result = 'L') AS losses,
       count(*) AS lineup_games,
       100 * count(*) FILTER (game_result = 'W') / count(*) AS win_percentage
FROM game_lineup_summary
GROUP BY team_id
