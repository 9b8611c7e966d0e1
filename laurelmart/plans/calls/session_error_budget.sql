-- uses: parsed_calls
WITH judged AS (
    SELECT *, count(*) OVER earlier AS place,
           count(*) OVER earlier < 500 AND count(*) FILTER (failed) OVER earlier < 10 AS reached
    FROM parsed_calls
    WINDOW earlier AS (PARTITION BY session_id ORDER BY requested_at, response_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT session_id, count(*) AS calls, count(*) FILTER (reached) AS processed,
       count(*) FILTER (reached AND award_rows > 0) AS with_awards,
       count(*) FILTER (reached AND award_rows = 0) AS empty_calls,
       count(*) FILTER (reached AND failed) AS errors,
       coalesce(sum(award_rows) FILTER (reached), 0)::BIGINT AS award_rows,
       arg_max(response_id, place) FILTER (reached) AS last_response_id,
       CASE processed WHEN calls THEN 'finished' WHEN 500 THEN 'player_limit' ELSE 'error_limit' END AS stop_reason
FROM judged
GROUP BY session_id
