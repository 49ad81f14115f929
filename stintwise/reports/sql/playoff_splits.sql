WITH by_type AS (
    SELECT lineup_hash, team_id, season_type, sum(duration_secs)::BIGINT AS secs,
           round(10000 * sum(plus_minus) / nullif(sum(possessions), 0))::BIGINT AS net
    FROM lineup_stint_stats JOIN scheduled_games USING (game_id)
    GROUP BY ALL
)
SELECT lineup_hash, team_id,
       coalesce(r.secs, 0) AS regular_seconds, coalesce(p.secs, 0) AS playoff_seconds,
       r.net / 100 AS regular_net_rating, p.net / 100 AS playoff_net_rating,
       (p.net - r.net) / 100 AS playoff_difference
FROM (SELECT * FROM by_type WHERE season_type = 'Regular Season') r
FULL JOIN (SELECT * FROM by_type WHERE season_type = 'Playoffs') p USING (lineup_hash, team_id)
