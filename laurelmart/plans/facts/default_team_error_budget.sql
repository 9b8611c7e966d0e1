-- uses: earliest_calls, default_team_candidates
WITH per_player AS (
    SELECT player_id, count(id) AS awards, coalesce(failed, true)::BIGINT AS failed_requests,
           count(*) FILTER (defaulted) AS default_teams, count(*) FILTER (refused) AS refused_rows
    FROM (SELECT DISTINCT id AS player_id FROM players)
    LEFT JOIN earliest_calls USING (player_id)
    LEFT JOIN default_team_candidates USING (player_id)
    GROUP BY player_id, failed
)
SELECT *, row_number() OVER (ORDER BY player_id) AS ask_no,
       (sum(failed_requests + default_teams + refused_rows) OVER (ORDER BY player_id))::BIGINT AS errors_so_far
FROM per_player
