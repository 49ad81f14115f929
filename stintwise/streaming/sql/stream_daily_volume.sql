SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, count(*) AS raw_rows,
       count(DISTINCT (game_id, action_id, fetched_at)) AS deliveries,
       raw_rows - deliveries AS repeats, count(DISTINCT game_id) AS games
FROM action_feed
GROUP BY fetch_date
