-- uses: pending_players, parsed_calls
WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY requested_at, response_id) AS nth FROM parsed_calls
), fared AS (
    SELECT player_id, coalesce(min(nth) FILTER (NOT failed), count(nth)) AS attempts,
           arg_min(response_id, nth) FILTER (NOT failed) AS settling,
           arg_min(award_rows, nth) FILTER (NOT failed) AS answered
    FROM pending_players LEFT JOIN tries USING (player_id)
    GROUP BY player_id
)
SELECT player_id, attempts,
       CASE WHEN answered > 0 THEN 'awards' WHEN answered = 0 THEN 'no_awards' ELSE 'pending' END AS harvest_state,
       settling AS response_id, coalesce(answered, 0) AS award_rows
FROM fared
