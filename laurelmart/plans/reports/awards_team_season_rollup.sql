-- uses: distinct_grains
SELECT CASE grouping(team_id, season) WHEN 0 THEN 'team_season' WHEN 1 THEN 'team' ELSE 'all' END AS total_level,
       team_id, season, count(*) AS awards, count(*) FILTER (all_nba_team_number > 0) AS ranked_awards,
       count(DISTINCT player_id) AS players
FROM distinct_grains
GROUP BY ROLLUP (team_id, season)
