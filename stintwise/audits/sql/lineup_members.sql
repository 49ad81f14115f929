SELECT player_id, count(*) AS stints
FROM (SELECT unnest([player1_id, player2_id, player3_id, player4_id, player5_id]) AS player_id
      FROM lineup_stints)
GROUP BY player_id
