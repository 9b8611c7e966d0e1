-- uses: distinct_grains
WITH years AS (
    SELECT DISTINCT player_id, season[1:4]::INT AS year FROM distinct_grains WHERE regexp_matches(season, '^[0-9]{4}')
), runs AS (
    SELECT player_id, min(year) AS opens, max(year) AS closes, count(*) AS span
    FROM (SELECT *, year - row_number() OVER (PARTITION BY player_id ORDER BY year) AS island FROM years)
    GROUP BY player_id, island
), spans AS (
    SELECT player_id, min(opens) AS first_year, max(closes) AS last_year, sum(span) AS honoured, max(span) AS longest
    FROM runs GROUP BY player_id
), main AS (
    SELECT player_id, team_id AS main_team_id FROM distinct_grains WHERE team_id <> 0 GROUP BY player_id, team_id
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, team_id) = 1
)
SELECT player_id, awards, teams, main_team_id, first_year, last_year,
       coalesce(honoured, 0)::BIGINT AS honoured_years, coalesce(longest, 0) AS longest_streak
FROM (SELECT player_id, count(*) AS awards, count(DISTINCT nullif(team_id, 0)) AS teams
      FROM distinct_grains GROUP BY ALL)
LEFT JOIN main USING (player_id)
LEFT JOIN spans USING (player_id)
