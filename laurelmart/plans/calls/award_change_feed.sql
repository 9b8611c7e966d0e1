-- uses: parsed_calls, call_awards
WITH successions AS (
    SELECT player_id, response_id, requested_at,
           lag(response_id) OVER (PARTITION BY player_id ORDER BY requested_at, response_id) AS previous
    FROM parsed_calls WHERE NOT failed
    QUALIFY previous IS NOT NULL
), snapshots AS (
    SELECT response_id AS call, upper(team) AS team, description, cleaned_rank AS all_nba_team_number, season,
           award_type, subtype1, subtype2
    FROM call_awards
), later AS (
    SELECT response_id, s.* EXCLUDE (call) FROM successions JOIN snapshots s ON call = response_id
), earlier AS (
    SELECT response_id, s.* EXCLUDE (call) FROM successions JOIN snapshots s ON call = previous
), changes AS (
    SELECT 'added' AS change_type, * FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT 'removed', * FROM (FROM earlier EXCEPT FROM later)
)
SELECT player_id, response_id, requested_at, changes.* EXCLUDE (response_id)
FROM changes JOIN successions USING (response_id)
