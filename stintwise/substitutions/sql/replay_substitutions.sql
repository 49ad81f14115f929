WITH RECURSIVE steps AS MATERIALIZED (
    SELECT game_id, p.team_id, action_id, prev_id, next_id,
           row_number() OVER (PARTITION BY game_id, p.team_id ORDER BY action_id) AS step
    FROM parse_substitutions p JOIN resolve_substitutes USING (game_id, action_id)
), states AS (
    SELECT game_id, team_id, 0::BIGINT AS step, NULL::BIGINT AS action_id, false AS applied,
           starters AS lineup
    FROM box_score_starters
    UNION ALL
    SELECT game_id, team_id, step, action_id, place IS NOT NULL,
           if(place IS NULL, lineup, lineup[:place - 1] || [next_id] || lineup[place + 1:])
    FROM (SELECT s.*, lineup, if(next_id IS NULL, NULL, list_position(lineup, prev_id)) AS place
          FROM states previous
          JOIN steps s ON s.game_id = previous.game_id AND s.team_id = previous.team_id
                      AND s.step = previous.step + 1)
)
SELECT game_id, action_id, team_id, applied,
       array_to_string(list_sort(lineup), '-') AS lineup_after
FROM states
WHERE step > 0
