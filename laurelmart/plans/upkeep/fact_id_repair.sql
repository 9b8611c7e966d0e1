WITH ordered AS (
    SELECT *,
           row_number() OVER (
               ORDER BY id, fh_proceso NULLS FIRST, player_id, player_fst_name NULLS FIRST, player_lst_name NULLS FIRST,
                        player_is_active NULLS FIRST, team_id, team NULLS FIRST, team_abb NULLS FIRST,
                        team_city NULLS FIRST, team_state NULLS FIRST, team_year_founded NULLS FIRST,
                        description NULLS FIRST, all_nba_team_number NULLS FIRST, season NULLS FIRST,
                        award_type NULLS FIRST, award_subtype1 NULLS FIRST, award_subtype2 NULLS FIRST) AS place
    FROM (SELECT DISTINCT * FROM stored_facts)
), judged AS (
    SELECT *, place > min(place) OVER (PARTITION BY id) AS displaced FROM ordered
)
SELECT * EXCLUDE (place, displaced)
         REPLACE (if(displaced, max(id) OVER () + count(*) FILTER (displaced) OVER (ORDER BY place), id) AS id),
       judged.id AS previous_id
FROM judged
