-- uses: player_columns, team_columns
SELECT s.* REPLACE (
    if(p.player_id IS NULL, s.player_fst_name, p.player_fst_name) AS player_fst_name,
    if(p.player_id IS NULL, s.player_lst_name, p.player_lst_name) AS player_lst_name,
    if(p.player_id IS NULL, s.player_is_active, p.player_is_active) AS player_is_active,
    if(t.team_id IS NULL, s.team, t.team) AS team,
    if(t.team_id IS NULL, s.team_abb, t.team_abb) AS team_abb,
    if(t.team_id IS NULL, s.team_city, t.team_city) AS team_city,
    if(t.team_id IS NULL, s.team_state, t.team_state) AS team_state,
    if(t.team_id IS NULL, s.team_year_founded, t.team_year_founded) AS team_year_founded,
    if(p.player_id IS NOT NULL AND json_array(s.player_fst_name, s.player_lst_name, s.player_is_active)
                                <> json_array(p.player_fst_name, p.player_lst_name, p.player_is_active)
       OR t.team_id IS NOT NULL AND json_array(s.team, s.team_abb, s.team_city, s.team_state, s.team_year_founded)
                                 <> json_array(t.team, t.team_abb, t.team_city, t.team_state, t.team_year_founded),
       TIMESTAMP '2024-07-01', s.fh_proceso) AS fh_proceso)
FROM stored_facts s
LEFT JOIN player_columns p ON p.player_id = s.player_id
LEFT JOIN team_columns t ON t.team_id = s.team_id AND t.team_id <> 0
