-- The distinct business rows that each good call gives.
-- uses: call_awards, player_columns, team_columns
SELECT DISTINCT response_id, a.player_id, p.* EXCLUDE (player_id), t.*, description,
                cleaned_rank AS all_nba_team_number, season, award_type,
                subtype1 AS award_subtype1, subtype2 AS award_subtype2
FROM call_awards a
JOIN team_columns t ON t.team = upper(a.team)
LEFT JOIN player_columns p USING (player_id)
