WITH entering AS (
    SELECT DISTINCT game_id, team_id, in_tenths AS change_tenths, player_id AS in_player_id,
           dense_rank() OVER (PARTITION BY game_id, team_id, in_tenths ORDER BY player_id) AS place
    FROM played_spells
), leaving AS (
    SELECT DISTINCT game_id, team_id, out_tenths AS change_tenths, player_id AS out_player_id,
           dense_rank() OVER (PARTITION BY game_id, team_id, out_tenths ORDER BY player_id) AS place
    FROM played_spells
)
SELECT game_id, team_id, change_tenths, in_player_id, out_player_id
FROM entering
LEFT JOIN leaving USING (game_id, team_id, change_tenths, place)
WHERE change_tenths > 0
