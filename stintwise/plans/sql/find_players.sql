WITH terms AS (
    SELECT DISTINCT player_name AS search_name
    FROM current_actions
    WHERE regexp_full_match(player_name, '(?s).\. .+')
)
SELECT search_name, count(id) AS candidates,
       coalesce(string_agg(id, '-' ORDER BY id), '') AS player_ids
FROM terms
LEFT JOIN player_list
    ON left(first_name, 1) = left(search_name, 1) AND contains(last_name, search_name[4:])
GROUP BY search_name
