-- The refreshed facts, without their ids.
-- uses: newest_good_calls, call_facts
SELECT * EXCLUDE (id) FROM stored_facts ANTI JOIN newest_good_calls USING (player_id)
UNION ALL
SELECT * EXCLUDE (response_id), TIMESTAMP '2024-07-01' FROM call_facts SEMI JOIN newest_good_calls USING (response_id)
