-- Each stored fact beside the rebuilt fact of its grain; either side may be missing.
-- uses: fact_full_rebuild
SELECT coalesce(e.player_id, s.player_id) AS player_id, coalesce(e.team_id, s.team_id) AS team_id,
       coalesce(e.grain, s.grain) AS grain, e.grain IS NOT NULL AS expected,
       s.id, s.fh_proceso, s.members = e.members AS is_current
FROM (SELECT *,
             json_array(player_id, team_id, description, all_nba_team_number, season, award_type, award_subtype1,
                        award_subtype2) AS grain,
             json_array(player_fst_name, player_lst_name, player_is_active, team, team_abb, team_city, team_state,
                        team_year_founded) AS members
      FROM fact_full_rebuild) e
FULL JOIN (SELECT *,
                  json_array(player_id, team_id, description, all_nba_team_number, season, award_type, award_subtype1,
                             award_subtype2) AS grain,
                  json_array(player_fst_name, player_lst_name, player_is_active, team, team_abb, team_city, team_state,
                             team_year_founded) AS members
           FROM stored_facts) s ON s.grain = e.grain
