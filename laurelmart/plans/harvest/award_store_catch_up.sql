-- uses: award_readings, newest_good_calls, call_awards
SELECT * EXCLUDE (player_id, rank_or_null, cleaned_rank, month_at, week_at)
FROM award_readings ANTI JOIN newest_good_calls USING (player_id)
UNION ALL
SELECT * EXCLUDE (response_id, entry_no, player_id, requested_at, cleaned_rank)
         REPLACE (player_id::VARCHAR AS person_id)
FROM call_awards SEMI JOIN newest_good_calls USING (response_id)
