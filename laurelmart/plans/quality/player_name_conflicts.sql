-- uses: award_readings
SELECT player_id, a.first_name AS award_first_name, a.last_name AS award_last_name,
       p.first_name AS listed_first_name, p.last_name AS listed_last_name, count(*) AS award_rows
FROM award_readings a JOIN (SELECT DISTINCT * FROM players) p ON p.id = a.player_id
WHERE nullif(upper(trim(a.first_name, ' ')), '') <> nullif(upper(trim(p.first_name, ' ')), '')
   OR nullif(upper(trim(a.last_name, ' ')), '') <> nullif(upper(trim(p.last_name, ' ')), '')
GROUP BY ALL
