WITH came_in AS (
    SELECT game_id, team_id, next_name AS player_name FROM parse_substitutions
), went_out AS (
    SELECT game_id, team_id, prev_name AS player_name FROM parse_substitutions
), sorted AS (
    SELECT *, 'in_and_out' AS movement FROM (FROM came_in INTERSECT FROM went_out)
    UNION ALL SELECT *, 'in_only' FROM (FROM came_in EXCEPT FROM went_out)
    UNION ALL SELECT *, 'out_only' FROM (FROM went_out EXCEPT FROM came_in)
)
SELECT * FROM sorted WHERE team_id IS NOT NULL AND player_name <> ''
