-- uses: input_cells
WITH counts (table_name, row_count, distinct_rows, distinct_keys) AS (
    SELECT 'teams', count(*), count(DISTINCT to_json(teams)), count(DISTINCT [id]) FROM teams
    UNION ALL
    SELECT 'players', count(*), count(DISTINCT to_json(players)), count(DISTINCT [id]) FROM players
    UNION ALL
    SELECT 'raw_awards', count(*), count(DISTINCT to_json(raw_awards)), count(DISTINCT [person_id]) FROM raw_awards
), sizes AS (
    SELECT table_name, bool_or(filled = 0) AS has_null_column, coalesce(sum(bytes), 0)::BIGINT AS logical_bytes
    FROM (SELECT table_name, column_name, count(cell) AS filled, sum(bytes) AS bytes FROM input_cells GROUP BY ALL)
    GROUP BY table_name
)
SELECT table_name, row_count, row_count - distinct_rows AS surplus_rows, surplus_rows > 0 AS has_duplicates,
       distinct_keys, has_null_column, logical_bytes,
       (round_even(logical_bytes * 100 / 1048576, 0)::BIGINT * 0.01)::DECIMAL(18, 2) AS size_mib
FROM counts JOIN sizes USING (table_name)
