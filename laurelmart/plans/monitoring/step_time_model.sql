-- uses: timed_events
WITH samples AS (
    SELECT * FROM timed_events WHERE succeeded AND rows_handled IS NOT NULL AND duration >= 0
), lines AS (
    SELECT step, run_mode, regr_intercept(duration, rows_handled) AS base_s,
           regr_slope(duration, rows_handled) AS per_row_s
    FROM samples GROUP BY step, run_mode HAVING count(*) >= 10 AND count(DISTINCT rows_handled) > 1
)
SELECT step, run_mode, count(*) AS events, base_s, per_row_s, sqrt(avg(residual * residual)) AS rmse_s,
       sum((residual > 0.5)::INT)::BIGINT AS slow_events
FROM (SELECT *, duration - base_s - per_row_s * rows_handled AS residual
      FROM samples LEFT JOIN lines USING (step, run_mode))
GROUP BY step, run_mode, base_s, per_row_s
