WITH named_slots AS (
    SELECT lineup_hash, team_id, full_name AS team_name, abbreviation,
           (SELECT player_name FROM clean_profiles WHERE player_id = player1_id) AS player1,
           (SELECT player_name FROM clean_profiles WHERE player_id = player2_id) AS player2,
           (SELECT player_name FROM clean_profiles WHERE player_id = player3_id) AS player3,
           (SELECT player_name FROM clean_profiles WHERE player_id = player4_id) AS player4,
           (SELECT player_name FROM clean_profiles WHERE player_id = player5_id) AS player5
    FROM lineup_aggregated_stats
    LEFT JOIN team_list ON id = team_id
)
SELECT *, concat(player1, ', ', player2, ', ', player3, ', ', player4, ', ', player5)
              AS lineup_label
FROM named_slots
