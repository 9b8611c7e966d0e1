-- Each player's newest good call.
-- uses: parsed_calls
SELECT * FROM parsed_calls WHERE NOT failed
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY requested_at DESC, response_id DESC) = 1
