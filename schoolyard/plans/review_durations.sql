-- First Start to first result per check, wrapping past midnight.
WITH s AS (SELECT check_id, arg_min(time, id) AS start_time FROM p2p WHERE state = 'Start' GROUP BY 1),
r AS (SELECT check_id, arg_min(time, id) AS result_time, arg_min(state, id) AS result_state
      FROM p2p WHERE state IN ('Success', 'Failure') GROUP BY 1)
SELECT s.check_id, s.start_time, r.result_time, r.result_state,
       CASE WHEN r.result_time - s.start_time < 0 THEN r.result_time - s.start_time + 86400000000
            ELSE r.result_time - s.start_time END AS duration_us
FROM s JOIN r ON r.check_id = s.check_id
WHERE s.start_time IS NOT NULL AND r.result_time IS NOT NULL
