SELECT count(*) AS stints, count(*) FILTER (possessions > 0) AS stints_with_possessions,
       count(offensive_rating) AS rated, stints_with_possessions - rated AS unrated,
       rated / nullif(stints_with_possessions, 0) AS rated_share
FROM lineup_stint_stats
