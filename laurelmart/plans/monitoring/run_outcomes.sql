-- uses: timed_events
SELECT run_id, count(*) AS events, count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (failed) AS errors,
       min(started) AS began_at, max(ended) AS ended_at, last(step ORDER BY started, event_id) AS last_step,
       CASE WHEN bool_or(step = 'load' AND succeeded) THEN 'loaded'
            WHEN last(failed ORDER BY started, event_id) THEN 'failed'
            WHEN last(succeeded ORDER BY started, event_id) THEN 'incomplete' ELSE 'killed' END AS outcome,
       coalesce(sum(rows_handled) FILTER (step = 'load' AND succeeded), 0)::BIGINT AS rows_loaded
FROM timed_events
GROUP BY run_id
