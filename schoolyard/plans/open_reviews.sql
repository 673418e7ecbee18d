-- Started reviews without a result, with the first Start row's reviewer and time.
WITH first_start AS (
  SELECT check_id, checking_peer, time,
         row_number() OVER (PARTITION BY check_id ORDER BY id) AS rn
  FROM p2p WHERE state = 'Start')
SELECT c.id, c.peer, c.task, c.date, s.checking_peer, s.time AS start_time
FROM checks c JOIN first_start s ON s.check_id = c.id AND s.rn = 1
WHERE NOT EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state IN ('Success', 'Failure'))
