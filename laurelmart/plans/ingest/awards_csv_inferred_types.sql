-- uses: awards_csv_ingest
WITH cells AS (
    SELECT file_name, column_name, nullif(cell, '') AS filled
    FROM awards_csv_ingest UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_name, line_no))))
)
SELECT file_name, column_name,
       CASE count(filled)
           WHEN 0 THEN 'empty'
           WHEN count(TRY_CAST(filled AS BIGINT)) FILTER (regexp_full_match(filled, ' *[+-]?[0-9]+ *')) THEN 'integer'
           WHEN count(*) FILTER (regexp_full_match(filled, ' *[+-]?[0-9]+(\.[0-9]+)? *')) THEN 'decimal'
           ELSE 'text' END AS inferred_type,
       count(filled) AS filled_values
FROM cells
GROUP BY file_name, column_name
