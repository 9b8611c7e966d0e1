-- uses: input_cells
SELECT table_name, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type,
       count(*) FILTER (present AND cell IS NULL) AS null_rows, count(cell) = 0 AS all_null,
       count(DISTINCT cell) AS distinct_values, (max(bytes) FILTER (column_type = 'VARCHAR'))::INT AS max_bytes
FROM input_cells
GROUP BY table_name, column_name, column_type
