-- uses: pending_players
SELECT player_id, ahead // 500 + 1 AS run_no, (ahead % 500 + 1)::INT AS slot
FROM (SELECT player_id, row_number() OVER (ORDER BY player_id) - 1 AS ahead FROM pending_players)
