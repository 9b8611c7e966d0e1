-- The facts of the completed store, without their ids.
-- uses: fact_full_rebuild, pending_players, parsed_calls, call_facts
WITH settling AS (
    SELECT response_id FROM parsed_calls SEMI JOIN pending_players USING (player_id)
    WHERE NOT failed
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY requested_at, response_id) = 1
)
SELECT *, false AS downloaded FROM fact_full_rebuild
UNION ALL
SELECT * EXCLUDE (response_id), TIMESTAMP '2024-07-01', true FROM call_facts SEMI JOIN settling USING (response_id)
