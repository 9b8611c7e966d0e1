-- uses: parsed_calls
WITH placed AS (
    SELECT *, row_number() OVER in_session AS place, lead(requested_at) OVER in_session AS next_at
    FROM parsed_calls
    WINDOW in_session AS (PARTITION BY session_id ORDER BY requested_at, response_id)
), islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY session_id ORDER BY place) AS island FROM placed WHERE failed
)
SELECT session_id, arg_min(response_id, place) AS first_response_id, min(requested_at) AS began_at,
       max(requested_at) AS last_failed_at, count(*) AS failures, count(DISTINCT player_id) AS players,
       arg_max_null(next_at, place) AS recovered_at
FROM islands
GROUP BY session_id, island
