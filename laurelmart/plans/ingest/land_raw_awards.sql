-- uses: earliest_calls, call_awards
SELECT player_id, entry_no::BIGINT AS id, * EXCLUDE (response_id, entry_no, player_id, requested_at, cleaned_rank)
FROM call_awards SEMI JOIN earliest_calls USING (response_id)
WHERE player_id IN (SELECT id FROM players)
