-- One row per team, as the fact table shows it.
SELECT DISTINCT id AS team_id, upper(full_name) AS team, abbreviation AS team_abb, city AS team_city,
                state AS team_state, coalesce(year_founded, 0) AS team_year_founded
FROM teams
