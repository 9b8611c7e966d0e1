-- uses: fact_full_rebuild
SELECT * EXCLUDE (fh_proceso),
       concat_ws(',',
           CASE WHEN strlen(player_fst_name) > 100 THEN 'player_fst_name' END,
           CASE WHEN strlen(player_lst_name) > 100 THEN 'player_lst_name' END,
           CASE WHEN strlen(team) > 256 THEN 'team' END,
           CASE WHEN strlen(team_abb) > 10 THEN 'team_abb' END,
           CASE WHEN strlen(team_city) > 100 THEN 'team_city' END,
           CASE WHEN strlen(team_state) > 100 THEN 'team_state' END,
           CASE WHEN strlen(description) > 256 THEN 'description' END,
           CASE WHEN strlen(season) > 10 THEN 'season' END,
           CASE WHEN strlen(award_type) > 25 THEN 'award_type' END,
           CASE WHEN strlen(award_subtype1) > 25 THEN 'award_subtype1' END,
           CASE WHEN strlen(award_subtype2) > 25 THEN 'award_subtype2' END) AS reasons
FROM fact_full_rebuild
WHERE reasons <> ''
