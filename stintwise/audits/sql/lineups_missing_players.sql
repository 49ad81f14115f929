WITH members AS (
    SELECT team_id, lineup_hash,
           unnest([player1_id, player2_id, player3_id, player4_id, player5_id]) AS player_id
    FROM lineup_aggregated_stats
)
SELECT team_id, count(DISTINCT lineup_hash) AS lineups,
       count(DISTINCT lineup_hash) FILTER (person_id IS NULL) AS lineups_missing,
       count(DISTINCT player_id) FILTER (person_id IS NULL) AS unknown_players
FROM members
LEFT JOIN profile_feed ON person_id = player_id
GROUP BY team_id
