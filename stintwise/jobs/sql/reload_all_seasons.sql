WITH loaded AS (
    SELECT * FROM game_outcomes JOIN scheduled_games USING (game_id) WHERE status = 'loaded'
), sizes AS (
    SELECT 'teams' AS table_name, count(*) AS size FROM team_list
    UNION ALL SELECT 'games', count(*) FROM loaded
    UNION ALL SELECT 'play_by_play', coalesce(sum(action_rows), 0) FROM loaded
    UNION ALL SELECT 'lineup_stints', coalesce(sum(stint_rows), 0) FROM loaded
    UNION ALL
    SELECT 'players', count(DISTINCT player_id)
    FROM current_actions JOIN loaded USING (game_id) JOIN clean_profiles USING (player_id)
    WHERE player_id <> 0 AND player_id NOT BETWEEN 1610612000 AND 1610613000
)
SELECT table_name, 0::BIGINT AS rows_after_reset, size::BIGINT AS rows_after_load FROM sizes
