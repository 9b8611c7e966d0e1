-- uses: award_readings
SELECT DISTINCT player_id AS person_id, first_name, last_name, team, description, cleaned_rank AS all_nba_team_number,
                season, month_at AS award_month, week_at AS award_week, conference, award_type, subtype1, subtype2,
                subtype3
FROM award_readings
WHERE player_id IS NOT NULL
