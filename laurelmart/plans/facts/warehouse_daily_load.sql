-- The database's table after a rebuild and the next day's refresh, without its ids.
-- uses: fact_full_rebuild, newest_good_calls, call_facts
SELECT * FROM (
    SELECT * FROM fact_full_rebuild ANTI JOIN newest_good_calls USING (player_id)
    UNION ALL
    SELECT * EXCLUDE (response_id), TIMESTAMP '2024-07-02'
    FROM call_facts SEMI JOIN newest_good_calls USING (response_id)
)
WHERE greatest(strlen(player_fst_name), strlen(player_lst_name), strlen(team_city), strlen(team_state), 0) <= 100
  AND greatest(strlen(team), strlen(description), 0) <= 256
  AND greatest(strlen(award_type), strlen(award_subtype1), strlen(award_subtype2), 0) <= 25
  AND greatest(strlen(team_abb), strlen(season), 0) <= 10
