-- uses: default_team_candidates
SELECT * EXCLUDE (defaulted, refused) FROM default_team_candidates WHERE NOT refused
