-- The spread over seasons, without the number of files.
SELECT season, count(*) AS row_count, count(DISTINCT player_id) AS players, min(player_id) AS min_player_id,
       max(player_id) AS max_player_id, count(*) / (SELECT count(*) FROM stored_facts) AS row_share,
       true AS files_sorted
FROM stored_facts
GROUP BY season
