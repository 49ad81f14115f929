WITH team_stints AS (
    SELECT *, [player1_id, player2_id, player3_id, player4_id, player5_id] AS members
    FROM lineup_stint_stats JOIN scheduled_games USING (game_id)
), compared AS (
    SELECT *, list_contains(members, player_id) AS plays
    FROM (SELECT DISTINCT season, team_id, unnest(members) AS player_id FROM team_stints)
    JOIN team_stints USING (season, team_id)
), summed AS (
    SELECT season, team_id, player_id,
           sum(if(plays, duration_secs, 0))::BIGINT AS on_seconds,
           sum(if(plays, 0, duration_secs))::BIGINT AS off_seconds,
           sum(if(plays, plus_minus, 0))::BIGINT AS on_plus_minus,
           sum(if(plays, 0, plus_minus))::BIGINT AS off_plus_minus,
           round(10000 * on_plus_minus / nullif(sum(if(plays, possessions, 0)), 0))::BIGINT
               AS on_net,
           round(10000 * off_plus_minus / nullif(sum(if(plays, 0, possessions)), 0))::BIGINT
               AS off_net
    FROM compared
    GROUP BY season, team_id, player_id
)
SELECT * EXCLUDE (on_net, off_net), on_net / 100 AS on_net_rating, off_net / 100 AS off_net_rating,
       (on_net - off_net) / 100 AS on_off_difference
FROM summed
