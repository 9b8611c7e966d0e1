-- The rebuilt facts, without their ids.
-- uses: award_readings, player_columns, team_columns
SELECT DISTINCT a.player_id, p.* EXCLUDE (player_id), t.*, description, cleaned_rank AS all_nba_team_number, season,
                award_type, subtype1 AS award_subtype1, subtype2 AS award_subtype2, TIMESTAMP '2024-07-01' AS fh_proceso
FROM award_readings a
JOIN team_columns t ON t.team = upper(a.team)
LEFT JOIN player_columns p USING (player_id)
WHERE a.player_id IS NOT NULL
