-- The occurrence facts, without their ids.
-- uses: clean_raw_awards, player_columns, team_columns
WITH candidates AS (
    SELECT a.person_id AS player_id, p.* EXCLUDE (player_id), t.*, description, all_nba_team_number, season,
           award_type, subtype1 AS award_subtype1, subtype2 AS award_subtype2
    FROM clean_raw_awards a
    JOIN team_columns t ON t.team = upper(a.team)
    LEFT JOIN player_columns p ON p.player_id = a.person_id
)
SELECT * FROM candidates
WHERE greatest(strlen(player_fst_name), strlen(player_lst_name), strlen(team_city), strlen(team_state), 0) <= 100
  AND greatest(strlen(team), strlen(description), 0) <= 256
  AND greatest(strlen(award_type), strlen(award_subtype1), strlen(award_subtype2), 0) <= 25
  AND greatest(strlen(team_abb), strlen(season), 0) <= 10
