WITH split AS (
    SELECT *, string_split(csv_line, ',') AS fields,
           list_sort([try_cast(field AS BIGINT) FOR field IN fields[7:11]]) AS players
    FROM stint_csv_lines
), judged AS (
    SELECT *,
           CASE WHEN starts_with(csv_line, 'game_id,') THEN 'header'
                WHEN csv_line IS NULL OR len(fields) <> 12 OR len(list_distinct(players)) <> 5
                  OR NOT regexp_full_match(fields[6], '-?\d+(\.\d+)?')
                  OR NOT list_bool_and([regexp_full_match(field, '\d{1,18}')
                                        FOR field IN fields[1:5] || fields[7:11]]) THEN 'bad'
                WHEN line_id > min(line_id) OVER (PARTITION BY csv_line) THEN 'repeat'
                ELSE 'ok' END AS status
    FROM split
), typed AS (
    SELECT line_id, fields[1]::BIGINT AS game_id, fields[2]::BIGINT AS team_id,
           fields[3]::BIGINT AS period, fields[4]::BIGINT AS start_num,
           fields[5]::BIGINT AS end_num, fields[6]::DOUBLE AS duration_secs,
           players[1] AS player1_id, players[2] AS player2_id, players[3] AS player3_id,
           players[4] AS player4_id, players[5] AS player5_id,
           array_to_string(players, '-') AS lineup_hash
    FROM judged
    WHERE status = 'ok'
)
SELECT line_id, status, typed.* EXCLUDE (line_id) FROM judged LEFT JOIN typed USING (line_id)
