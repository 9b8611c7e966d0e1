-- The distinct events, with how they ended and how long they took.
SELECT DISTINCT *, error_text IS NOT NULL AS failed, error_text IS NULL AND ended IS NOT NULL AS succeeded,
                date_diff('microsecond', started, ended) / 1000000 AS duration,
                (round_even(date_diff('microsecond', started, ended) / 10000, 0)::BIGINT * 0.01)::DECIMAL(18, 2)
                    AS elapsed_s
FROM run_events
