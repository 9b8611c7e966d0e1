SELECT * REPLACE (if(all_nba_team_number IN (10, 20, 30), all_nba_team_number // 10, all_nba_team_number)
                      AS all_nba_team_number,
                  if(all_nba_team_number IN (10, 20, 30), TIMESTAMP '2024-07-01', fh_proceso) AS fh_proceso)
FROM stored_facts
