WITH cuts AS (
    SELECT DISTINCT game_id, team_id, unnest([in_tenths, out_tenths]) AS start_tenths
    FROM played_spells
), stretches AS (
    SELECT *, lead(start_tenths) OVER (PARTITION BY game_id, team_id ORDER BY start_tenths)
                  AS end_tenths
    FROM cuts
)
SELECT s.game_id, s.team_id, start_tenths, end_tenths,
       list_sort(list_distinct(list(player_id))) AS members
FROM stretches s
LEFT JOIN played_spells p
    ON p.game_id = s.game_id AND p.team_id = s.team_id
   AND in_tenths <= start_tenths AND out_tenths >= end_tenths
WHERE end_tenths IS NOT NULL
GROUP BY s.game_id, s.team_id, start_tenths, end_tenths
