-- uses: award_readings, team_columns, fact_full_rebuild
WITH distinct_rows AS (
    SELECT *, count(*) AS copies FROM award_readings GROUP BY ALL
), intake AS (
    SELECT season, sum(copies)::BIGINT AS raw_rows, sum(copies - 1)::BIGINT AS repeated_rows,
           count(*) FILTER (player_id IS NULL) AS bad_id_rows,
           count(player_id) FILTER (matches IS NULL) AS no_team_rows,
           coalesce(sum(matches - 1) FILTER (player_id IS NOT NULL), 0)::BIGINT AS extra_team_rows,
           coalesce(sum(matches) FILTER (player_id IS NOT NULL), 0)::BIGINT AS candidates
    FROM distinct_rows a
    LEFT JOIN (SELECT team, count(*) AS matches FROM team_columns GROUP BY team) t ON t.team = upper(a.team)
    GROUP BY season
), loaded AS (
    SELECT season, count(*) AS n, count(*) FILTER (player_id NOT IN (SELECT id FROM players)) AS strangers
    FROM fact_full_rebuild GROUP BY season
)
SELECT intake.* EXCLUDE (candidates), candidates - coalesce(n, 0) AS merged_rows, coalesce(n, 0) AS fact_rows,
       coalesce(strangers, 0) AS unknown_player_rows
FROM intake LEFT JOIN loaded ON loaded.season IS NOT DISTINCT FROM intake.season
