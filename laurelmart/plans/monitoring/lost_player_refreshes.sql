-- uses: timed_events
WITH refreshes AS (
    SELECT *, max(started) FILTER (step = 'load') OVER (PARTITION BY player_id) AS last_load_at
    FROM timed_events WHERE succeeded AND run_mode = 'refresh' AND player_id IS NOT NULL
)
SELECT player_id, min(started) AS lost_since, first(run_id ORDER BY started, event_id) AS lost_in_run,
       count(*) AS open_deletes, last_load_at
FROM refreshes
WHERE step = 'delete' AND (last_load_at IS NULL OR started > last_load_at)
GROUP BY player_id, last_load_at
