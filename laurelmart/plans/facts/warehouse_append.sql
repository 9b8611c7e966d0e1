SELECT team_id, count(*) AS row_count, count(DISTINCT player_id) AS players,
       count(*) FILTER (season IS NULL) AS null_seasons, max(id) AS max_id, max(fh_proceso) AS last_loaded
FROM stored_facts
WHERE greatest(strlen(player_fst_name), strlen(player_lst_name), strlen(team_city), strlen(team_state), 0) <= 100
  AND greatest(strlen(team), strlen(description), 0) <= 256
  AND greatest(strlen(award_type), strlen(award_subtype1), strlen(award_subtype2), 0) <= 25
  AND greatest(strlen(team_abb), strlen(season), 0) <= 10
GROUP BY team_id
