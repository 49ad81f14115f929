SELECT person_id AS player_id,
       CASE WHEN trim(player_slug, ' ') <> '' THEN player_slug
            WHEN trim(display_first_last, ' ') <> '' THEN display_first_last END AS player_name,
       player_position AS position,
       CASE WHEN trim(height, ' ') <> '' THEN height END AS height,
       CASE WHEN regexp_full_match(trim(weight, ' '), '\d{1,4}') THEN weight::INT END AS weight
FROM profile_feed
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY fetched_at DESC) = 1
