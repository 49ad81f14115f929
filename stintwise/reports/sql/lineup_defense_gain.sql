WITH lineups AS (
    SELECT lineup_hash, team_id, round(100 * sum(duration_secs) / 60) / 100 AS total_minutes,
           sum(points_allowed) AS allowed, sum(possessions) AS shots
    FROM lineup_stint_stats
    GROUP BY ALL
), rated AS (
    SELECT *, round(10000 * allowed / nullif(shots, 0))::BIGINT AS own,
           round(10000 * sum(allowed) OVER rest / nullif(sum(shots) OVER rest, 0))::BIGINT AS other
    FROM lineups
    WINDOW rest AS (PARTITION BY team_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT lineup_hash, team_id, total_minutes, own / 100 AS defensive_rating,
       other / 100 AS other_lineups_rating, (other - own) / 100 AS defense_gain
FROM rated
WHERE total_minutes >= 10
