-- uses: parsed_calls, newest_good_calls
SELECT player_id, count(*) AS calls, count(*) FILTER (c.failed) AS failures,
       g.requested_at AS last_good_at, g.award_rows,
       CASE WHEN g.award_rows > 0 THEN 'awards' WHEN g.award_rows = 0 THEN 'no_awards' ELSE 'pending' END
           AS harvest_state,
       count(*) FILTER (g.response_id IS NULL OR (c.requested_at, c.response_id) > (g.requested_at, g.response_id))
           AS failures_since
FROM parsed_calls c LEFT JOIN newest_good_calls g USING (player_id)
GROUP BY player_id, g.requested_at, g.award_rows
