-- Every cell of the three inputs as text, with its size in bytes.
WITH cells AS (
    SELECT 'teams' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM teams)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'players', * FROM (SELECT COLUMNS(*)::VARCHAR FROM players)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_awards', * FROM raw_awards UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'teams' AS table_name, column_name, column_type FROM (DESCRIBE teams)
    UNION ALL
    SELECT 'players', column_name, column_type FROM (DESCRIBE players)
    UNION ALL
    SELECT 'raw_awards', column_name, column_type FROM (DESCRIBE raw_awards)
)
SELECT declared.*, cell, cells.table_name IS NOT NULL AS present,
       CASE WHEN cell IS NOT NULL THEN
           CASE column_type WHEN 'BIGINT' THEN 8 WHEN 'INTEGER' THEN 4 WHEN 'BOOLEAN' THEN 1 ELSE strlen(cell) END
       END AS bytes
FROM declared LEFT JOIN cells USING (table_name, column_name)
