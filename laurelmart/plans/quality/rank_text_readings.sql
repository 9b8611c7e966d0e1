-- uses: award_readings
SELECT all_nba_team_number AS rank_text, count(*) AS award_rows,
       replace(rank_text, '.0', '') AS without_point_zero,
       regexp_replace(without_point_zero, '\(.*\)', '0', 'g') AS without_brackets,
       if(contains(rank_text, '.'), 0, cleaned_rank) AS strict_rank, cleaned_rank
FROM award_readings
GROUP BY all_nba_team_number, cleaned_rank
