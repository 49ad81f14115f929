WITH sides AS (
    SELECT DISTINCT game_id, team_id
    FROM current_actions JOIN validate_games USING (game_id) WHERE accepted AND team_id <> 0
), play_list AS (
    SELECT a.game_id, action_id, period, points, o.team_id AS offense_team_id,
           d.team_id AS defense_team_id,
           row_number() OVER (PARTITION BY a.game_id ORDER BY action_id)
               - row_number() OVER (PARTITION BY a.game_id, o.team_id, period ORDER BY action_id)
               AS island
    FROM scored_actions a
    JOIN sides o ON o.game_id = a.game_id AND o.team_id = coalesce(nullif(a.team_id, 0), player_id)
    JOIN sides d ON d.game_id = a.game_id AND d.team_id <> o.team_id
    WHERE action_type IN ('Made Shot', 'Missed Shot', 'Free Throw', 'Turnover')
), runs AS (
    SELECT game_id, period, offense_team_id, defense_team_id, min(action_id) AS first_action_id,
           max(action_id) AS last_action_id, count(*) AS plays, sum(points)::BIGINT AS points
    FROM play_list
    GROUP BY game_id, period, offense_team_id, defense_team_id, island
), holders AS (
    SELECT game_id, team_id, action_id, arg_max(lineup_hash, start_tenths) AS lineup_hash
    FROM held_actions
    GROUP BY ALL
)
SELECT r.game_id,
       row_number() OVER (PARTITION BY r.game_id ORDER BY first_action_id)::INT AS possession_no,
       period, first_action_id, last_action_id, offense_team_id, defense_team_id,
       o.lineup_hash AS offense_lineup, d.lineup_hash AS defense_lineup, plays, points
FROM runs r
LEFT JOIN holders o
    ON o.game_id = r.game_id AND o.team_id = offense_team_id AND o.action_id = first_action_id
LEFT JOIN holders d
    ON d.game_id = r.game_id AND d.team_id = defense_team_id AND d.action_id = first_action_id
