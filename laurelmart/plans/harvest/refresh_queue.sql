-- uses: newest_good_calls
SELECT player_id, greatest(loaded_at, requested_at) AS last_synced,
       floor(date_diff('microsecond', last_synced, TIMESTAMP '2024-07-01') / 86400000000)::BIGINT AS days_stale,
       row_number() OVER (ORDER BY last_synced NULLS FIRST, player_id) AS queue_position
FROM (SELECT DISTINCT id AS player_id FROM players WHERE is_active)
LEFT JOIN (SELECT player_id, max(fh_proceso) AS loaded_at FROM stored_facts GROUP BY ALL) USING (player_id)
LEFT JOIN newest_good_calls USING (player_id)
