SELECT *, count(*) OVER same AS copies
FROM stored_facts
WINDOW same AS (PARTITION BY player_id, player_fst_name, player_lst_name, player_is_active, team_id, team, team_abb,
                             team_city, team_state, team_year_founded, description, all_nba_team_number, season,
                             award_type, award_subtype1, award_subtype2)
QUALIFY row_number() OVER (same ORDER BY id, fh_proceso NULLS FIRST) = 1
