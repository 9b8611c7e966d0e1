-- uses: award_readings, newest_good_calls
SELECT player_id, coalesce(n, 0) AS store_rows, coalesce(award_rows, 0) AS answer_rows, requested_at AS answered_at
FROM (SELECT DISTINCT id AS player_id FROM no_award_players)
LEFT JOIN (SELECT player_id, count(*) AS n FROM award_readings GROUP BY ALL) USING (player_id)
LEFT JOIN newest_good_calls USING (player_id)
WHERE store_rows > 0 OR answer_rows > 0
