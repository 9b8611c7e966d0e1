-- uses: distinct_grains, newest_good_calls, call_facts
WITH answered AS (
    SELECT player_id, team_id, description, all_nba_team_number, season, award_type, award_subtype1, award_subtype2
    FROM call_facts SEMI JOIN newest_good_calls USING (response_id)
), fates AS (
    SELECT player_id, 'kept' AS fate FROM (FROM answered INTERSECT FROM distinct_grains)
    UNION ALL
    SELECT player_id, 'gained' FROM (FROM answered EXCEPT FROM distinct_grains)
    UNION ALL
    SELECT player_id, 'lost' FROM (FROM distinct_grains EXCEPT FROM answered)
)
SELECT player_id, response_id, count(*) FILTER (fate = 'kept') AS awards_kept,
       count(*) FILTER (fate = 'gained') AS awards_gained, count(*) FILTER (fate = 'lost') AS awards_lost,
       coalesce(bool_and(fate = 'lost'), false) AS loses_all
FROM newest_good_calls LEFT JOIN fates USING (player_id)
GROUP BY player_id, response_id
