-- uses: stored_against_rebuild
WITH grains AS (
    SELECT player_id, team_id, grain, expected, count(id) AS copies, bool_or(is_current) AS any_current
    FROM stored_against_rebuild GROUP BY ALL
)
SELECT player_id, team_id,
       count(*) FILTER (expected) AS expected_rows,
       sum(copies)::BIGINT AS stored_rows,
       count(*) FILTER (copies = 0) AS missing_rows,
       count(*) FILTER (NOT expected) AS obsolete_rows,
       stored_rows - count(*) FILTER (copies > 0) AS surplus_rows,
       count(*) FILTER (NOT any_current) AS outdated_rows
FROM grains
GROUP BY player_id, team_id
HAVING missing_rows + obsolete_rows + surplus_rows + outdated_rows > 0
