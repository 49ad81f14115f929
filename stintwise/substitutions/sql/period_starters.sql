WITH marked AS (
    SELECT *, player_id <> 0 AND player_id NOT BETWEEN 1610612000 AND 1610613000 AS is_real,
           min(action_id) FILTER (action_type = 'Substitution')
               OVER (PARTITION BY game_id, team_id, period) AS first_change
    FROM current_actions
    WHERE team_id <> 0 AND period IS NOT NULL
), gathered AS (
    SELECT game_id, team_id, period,
           coalesce(list(DISTINCT player_id)
               FILTER (is_real AND (first_change IS NULL OR action_id < first_change)), []) AS seen,
           list(player_id ORDER BY action_id)
               FILTER (is_real AND action_type = 'Substitution') AS taken_off
    FROM marked
    GROUP BY ALL
), completed AS (
    SELECT *, if(len(seen) < 5, [p FOR p IN taken_off IF p NOT IN seen][1], NULL) AS extra
    FROM gathered
)
SELECT game_id, team_id, period,
       array_to_string(list_sort(list_distinct(seen || [extra])), '-') AS starters,
       len(list_distinct(seen || [extra]))::INT AS starter_count,
       extra IS NOT NULL AS topped_up
FROM completed
