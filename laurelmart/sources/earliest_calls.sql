-- Each player's earliest call, good or failed.
-- uses: parsed_calls
SELECT * FROM parsed_calls
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY requested_at, response_id) = 1
