-- uses: award_readings, pending_players, earliest_calls
WITH fared AS (
    SELECT player_id, asked, if(asked, answer.award_rows, coalesce(held.n, 0)) AS known_rows
    FROM (SELECT DISTINCT id AS player_id, id IN (FROM pending_players) AS asked FROM players)
    LEFT JOIN earliest_calls answer USING (player_id)
    LEFT JOIN (SELECT player_id, count(*) AS n FROM award_readings GROUP BY ALL) held USING (player_id)
)
SELECT player_id, asked, coalesce(known_rows, 0) AS award_rows,
       CASE WHEN known_rows > 0 THEN 'awards' WHEN known_rows = 0 THEN 'no_awards' ELSE 'pending' END AS harvest_state
FROM fared
