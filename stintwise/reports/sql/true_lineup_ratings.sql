WITH attacking AS (
    SELECT offense_lineup AS lineup_hash, offense_team_id AS team_id, count(*) AS attacks,
           sum(points) AS scored, round(10000 * scored / attacks)::BIGINT AS offense
    FROM possession_stats WHERE offense_lineup IS NOT NULL GROUP BY 1, 2
), defending AS (
    SELECT defense_lineup AS lineup_hash, defense_team_id AS team_id, count(*) AS stands,
           sum(points) AS allowed, round(10000 * allowed / stands)::BIGINT AS defense
    FROM possession_stats WHERE defense_lineup IS NOT NULL GROUP BY 1, 2
)
SELECT lineup_hash, team_id,
       coalesce(attacks, 0) AS offensive_possessions, coalesce(stands, 0) AS defensive_possessions,
       coalesce(scored, 0)::BIGINT AS points_scored, coalesce(allowed, 0)::BIGINT AS points_allowed,
       offense / 100 AS offensive_rating, defense / 100 AS defensive_rating,
       (offense - defense) / 100 AS net_rating
FROM attacking FULL JOIN defending USING (lineup_hash, team_id)
