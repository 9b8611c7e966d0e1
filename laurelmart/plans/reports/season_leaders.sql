-- uses: distinct_grains
WITH podium AS (
    SELECT team_id, season, row_number() OVER (PARTITION BY team_id, season ORDER BY count(*) DESC, player_id) AS place,
           player_id, count(*) AS awards
    FROM distinct_grains
    WHERE team_id <> 0 AND season IS NOT NULL
    GROUP BY team_id, season, player_id
    QUALIFY place <= 3
)
SELECT team_id, season, place::INT AS place, player_id, first_name, last_name, awards
FROM podium LEFT JOIN (SELECT DISTINCT * FROM players) ON id = player_id
