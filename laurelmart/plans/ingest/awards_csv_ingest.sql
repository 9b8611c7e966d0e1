WITH marked AS (
    SELECT *,
           translate(regexp_replace(line_text, '^\x{FEFF}', ''),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               = 'PERSON_ID,FIRST_NAME,LAST_NAME,TEAM,DESCRIPTION,ALL_NBA_TEAM_NUMBER,SEASON,MONTH,WEEK,CONFERENCE,'
                 || 'TYPE,SUBTYPE1,SUBTYPE2,SUBTYPE3' AS is_header
    FROM award_csv_lines
), records AS (
    SELECT file_name, line_no,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
            FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)] AS f
    FROM marked
    WHERE file_name IN (SELECT file_name FROM marked WHERE line_no = 1 AND is_header)
      AND NOT is_header
      AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){14}')
)
SELECT file_name, line_no, f[1] AS person_id, f[2] AS first_name, f[3] AS last_name, f[4] AS team, f[5] AS description,
       f[6] AS all_nba_team_number, f[7] AS season, f[8] AS award_month, f[9] AS award_week, f[10] AS conference,
       f[11] AS award_type, f[12] AS subtype1, f[13] AS subtype2, f[14] AS subtype3
FROM records
