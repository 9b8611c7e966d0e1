SELECT fh_proceso, count(*) AS row_count, count(DISTINCT player_id) AS players, min(id) AS min_id, max(id) AS max_id,
       count(*) FILTER (step > 1) AS id_gaps, greatest(max(step) - 1, 0) AS longest_gap,
       count(*) FILTER (loads > 1) AS colliding_rows
FROM (SELECT *, id - lag(id) OVER (PARTITION BY fh_proceso ORDER BY id) AS step FROM stored_facts)
JOIN (SELECT id, count(*) AS loads FROM (SELECT DISTINCT id, fh_proceso FROM stored_facts) GROUP BY id) USING (id)
GROUP BY fh_proceso
