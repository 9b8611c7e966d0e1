SELECT * FROM stored_facts ANTI JOIN (SELECT player_id FROM run_events WHERE step = 'delete') USING (player_id)
