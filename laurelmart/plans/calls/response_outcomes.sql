-- uses: parsed_calls
SELECT response_id, player_id,
       CASE WHEN failed THEN 'error' WHEN award_rows > 0 THEN 'ok' ELSE 'empty' END AS outcome,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_status'
            WHEN failed THEN 'bad_payload' END AS failure,
       award_rows,
       (round_even(date_diff('microsecond', requested_at, finished_at) / 10000, 0)::BIGINT * 0.01)::DECIMAL(18, 2)
           AS elapsed_s
FROM parsed_calls
