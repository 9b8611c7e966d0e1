-- uses: timed_events
SELECT started::DATE AS run_day, step, run_mode, count(*) AS attempts, count(*) FILTER (failed) AS failures,
       count(*) FILTER (NOT failed AND NOT succeeded) AS killed,
       count(*) FILTER (succeeded AND elapsed_s > 0.5) AS over_threshold,
       (sum(elapsed_s) FILTER (succeeded))::DECIMAL(18, 2) AS total_s,
       (list(elapsed_s ORDER BY elapsed_s) FILTER (succeeded))[(count(*) FILTER (succeeded) + 1) // 2] AS median_s,
       max(elapsed_s) FILTER (succeeded) AS max_s
FROM timed_events
GROUP BY ALL
