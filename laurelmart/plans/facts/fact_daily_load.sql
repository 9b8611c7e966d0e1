-- uses: fact_full_rebuild, newest_good_calls, call_facts
WITH refreshed AS (
    SELECT player_id, false AS added FROM fact_full_rebuild ANTI JOIN newest_good_calls USING (player_id)
    UNION ALL
    SELECT player_id, true FROM call_facts SEMI JOIN newest_good_calls USING (response_id)
)
SELECT 1 AS run_no, 'rebuild' AS run_mode, (SELECT count(*) FROM stored_facts) AS rows_before,
       0::BIGINT AS rows_after_create, 0::BIGINT AS rows_after_delete, (SELECT count(*) FROM raw_awards) AS awards_read,
       count(*) AS rows_loaded, count(*) AS rows_final, count(DISTINCT player_id) AS players_final
FROM fact_full_rebuild
UNION ALL
SELECT 2, 'refresh', (SELECT count(*) FROM fact_full_rebuild), (SELECT count(*) FROM fact_full_rebuild),
       count(*) FILTER (NOT added), (SELECT coalesce(sum(award_rows), 0)::BIGINT FROM newest_good_calls),
       count(*) FILTER (added), count(*), count(DISTINCT player_id)
FROM refreshed
