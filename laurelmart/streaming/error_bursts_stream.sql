-- uses: timed_events
WITH marked AS (
    SELECT *, started > lag(started) OVER (PARTITION BY step ORDER BY started, event_id) + INTERVAL 30 MINUTE AS opens
    FROM timed_events WHERE failed
)
SELECT step, min(started) AS began_at, max(started) AS last_at, count(*) AS failures,
       count(*) FILTER (attempt > 1) AS failed_retries
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY step ORDER BY started, event_id) AS burst FROM marked)
GROUP BY step, burst
