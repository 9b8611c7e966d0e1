-- uses: award_readings
SELECT player_id, first_name, last_name, count(*) AS award_count,
       row_number() OVER (ORDER BY count(*) DESC, player_id, first_name, last_name) AS frequency_rank
FROM (SELECT DISTINCT * FROM award_readings)
WHERE player_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY player_id, first_name, last_name
