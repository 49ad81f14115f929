WITH RECURSIVE sides AS MATERIALIZED (
    SELECT lineup_a AS lineup_hash, team_a_id AS team_id, lineup_b AS faced, team_b_id AS faced_id,
           points_a - points_b AS margin, length_tenths / 28800 AS weight
    FROM lineup_matchups
    UNION ALL
    SELECT lineup_b, team_b_id, lineup_a, team_a_id, points_b - points_a, length_tenths / 28800
    FROM lineup_matchups
), ratings AS (
    SELECT DISTINCT lineup_hash, team_id, 0 AS pass_no, 0::BIGINT AS matchups, 0::DOUBLE AS rating
    FROM sides
    UNION ALL
    SELECT s.lineup_hash, s.team_id, pass_no + 1, count(*),
           sum(margin + weight * rating) / (1 + sum(weight))
    FROM sides s
    JOIN ratings r ON r.lineup_hash = faced AND r.team_id = faced_id
    WHERE pass_no < 20
    GROUP BY s.lineup_hash, s.team_id, pass_no
)
SELECT lineup_hash, team_id, max(matchups) AS matchups,
       max(rating) FILTER (pass_no = 1) AS raw_rating,
       max(rating) FILTER (pass_no = 20) AS adjusted_rating
FROM ratings
GROUP BY lineup_hash, team_id
