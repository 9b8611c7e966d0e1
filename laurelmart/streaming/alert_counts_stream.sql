-- uses: detect_alerts
SELECT date_trunc('hour', started) AS hour_start, alert_type, title, count(*) AS alerts, min(started) AS first_at,
       max(started) AS last_at, max(elapsed_s) AS max_elapsed_s
FROM detect_alerts
GROUP BY ALL
