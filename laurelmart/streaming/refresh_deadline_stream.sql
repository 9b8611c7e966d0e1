-- uses: timed_events
SELECT event_id, run_id, run_mode, player_id, ended AS deleted_at, ended + INTERVAL 10 MINUTE AS deadline
FROM timed_events d
WHERE succeeded AND step = 'delete'
  AND NOT EXISTS (SELECT 1 FROM timed_events l
                  WHERE l.succeeded AND l.step = 'load' AND l.run_id = d.run_id
                    AND l.ended BETWEEN d.ended AND d.ended + INTERVAL 10 MINUTE)
