-- uses: award_readings
WITH findings (column_name, bad_value) AS (
    SELECT 'person_id', person_id FROM award_readings WHERE player_id IS NULL
    UNION ALL
    SELECT 'all_nba_team_number', all_nba_team_number FROM award_readings
    WHERE rank_or_null IS NULL AND all_nba_team_number <> '' AND all_nba_team_number NOT LIKE '(%)'
    UNION ALL
    SELECT 'award_month', award_month FROM award_readings WHERE month_at IS NULL AND award_month <> ''
    UNION ALL
    SELECT 'award_week', award_week FROM award_readings WHERE week_at IS NULL AND award_week <> ''
)
SELECT *, count(*) AS award_rows FROM findings GROUP BY ALL
