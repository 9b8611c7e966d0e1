-- uses: award_readings
WITH commonest AS (
    SELECT player_id, first_name, last_name
    FROM award_readings
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
    GROUP BY player_id, first_name, last_name
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, last_name, first_name) = 1
)
SELECT DISTINCT *, false AS inferred FROM players
UNION ALL
SELECT player_id, first_name, last_name, NULL, true
FROM (SELECT player_id FROM award_readings WHERE player_id IS NOT NULL EXCEPT SELECT id FROM players)
LEFT JOIN commonest USING (player_id)
