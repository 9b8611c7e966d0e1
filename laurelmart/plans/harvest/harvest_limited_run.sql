-- uses: pending_players, earliest_calls
WITH queued AS (
    SELECT player_id, award_rows AS answered, row_number() OVER (ORDER BY player_id) AS place,
           count(*) FILTER (award_rows IS NULL)
               OVER (ORDER BY player_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS failures_before
    FROM pending_players LEFT JOIN earliest_calls USING (player_id)
)
SELECT player_id,
       CASE WHEN place > 500 OR failures_before >= 10 THEN 'not_reached'
            WHEN answered > 0 THEN 'awards' WHEN answered = 0 THEN 'empty' ELSE 'failed' END AS outcome,
       CASE WHEN outcome <> 'not_reached' THEN place::INT END AS ask_no,
       if(outcome = 'awards', answered, 0) AS award_rows
FROM queued
