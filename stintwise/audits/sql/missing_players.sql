SELECT * FROM lineup_members WHERE player_id NOT IN (SELECT person_id FROM profile_feed)
