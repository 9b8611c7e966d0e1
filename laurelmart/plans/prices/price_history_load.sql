-- uses: current_bars
WITH kept AS (
    SELECT * EXCLUDE (bar_date, fetched_at), bar_date
    FROM current_bars WHERE bar_date > TIMESTAMP '2023-06-14' AND bar_date <= TIMESTAMP '2024-06-14'
)
SELECT * FROM kept
UNION ALL
SELECT DISTINCT symbol, 2, 3, 4, 5, 6, 7, 8, TIMESTAMP '2024-07-01' FROM kept
