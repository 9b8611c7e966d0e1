-- The listed players who have neither awards nor a place in the cache.
-- uses: award_readings
SELECT id AS player_id FROM players EXCEPT SELECT player_id FROM award_readings EXCEPT SELECT id FROM no_award_players
