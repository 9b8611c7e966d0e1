-- One row per distinct award in a newest good call and matching team, whether or not it fits the table.
-- uses: newest_good_calls, call_awards, player_columns, team_columns
WITH dates AS (
    SELECT text,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                     AND text NOT LIKE '0000%' THEN TRY_CAST(text AS TIMESTAMP)
                WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}')
                     AND text NOT LIKE '%0000' THEN try_strptime(text, '%m/%d/%Y') END AS parsed
    FROM (SELECT award_month AS text FROM call_awards UNION SELECT award_week FROM call_awards)
), occurrences AS (
    SELECT DISTINCT player_id, first_name, last_name, team, description, cleaned_rank, season, m.parsed AS month_at,
                    w.parsed AS week_at, conference, award_type, subtype1, subtype2, subtype3
    FROM call_awards
    SEMI JOIN newest_good_calls USING (response_id)
    LEFT JOIN dates m ON m.text = award_month
    LEFT JOIN dates w ON w.text = award_week
)
SELECT a.player_id, p.* EXCLUDE (player_id), t.*, description, cleaned_rank AS all_nba_team_number, season,
       award_type, subtype1 AS award_subtype1, subtype2 AS award_subtype2
FROM occurrences a
JOIN team_columns t ON t.team = upper(a.team)
LEFT JOIN player_columns p USING (player_id)
