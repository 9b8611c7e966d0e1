-- The refreshed occurrence facts, without their ids.
-- uses: pair_candidates
SELECT * EXCLUDE (id, fh_proceso) FROM stored_facts ANTI JOIN pair_candidates USING (player_id, team_id)
UNION ALL
SELECT * FROM pair_candidates
WHERE greatest(strlen(player_fst_name), strlen(player_lst_name), strlen(team_city), strlen(team_state), 0) <= 100
  AND greatest(strlen(team), strlen(description), 0) <= 256
  AND greatest(strlen(award_type), strlen(award_subtype1), strlen(award_subtype2), 0) <= 25
  AND greatest(strlen(team_abb), strlen(season), 0) <= 10
