-- Reference values naming no parent row, per declared reference.
SELECT 'tasks' AS table_name, 'foreign_key' AS rule, 'parent_task' AS column_name, CAST(x.parent_task AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM tasks x WHERE x.parent_task IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tasks y WHERE y.title = x.parent_task)
GROUP BY x.parent_task
UNION ALL
SELECT 'checks' AS table_name, 'foreign_key' AS rule, 'peer' AS column_name, CAST(x.peer AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM checks x WHERE x.peer IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.peer)
GROUP BY x.peer
UNION ALL
SELECT 'checks' AS table_name, 'foreign_key' AS rule, 'task' AS column_name, CAST(x.task AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM checks x WHERE x.task IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tasks y WHERE y.title = x.task)
GROUP BY x.task
UNION ALL
SELECT 'p2p' AS table_name, 'foreign_key' AS rule, 'check_id' AS column_name, CAST(x.check_id AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM p2p x WHERE x.check_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM checks y WHERE y.id = x.check_id)
GROUP BY x.check_id
UNION ALL
SELECT 'p2p' AS table_name, 'foreign_key' AS rule, 'checking_peer' AS column_name, CAST(x.checking_peer AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM p2p x WHERE x.checking_peer IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.checking_peer)
GROUP BY x.checking_peer
UNION ALL
SELECT 'verter' AS table_name, 'foreign_key' AS rule, 'check_id' AS column_name, CAST(x.check_id AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM verter x WHERE x.check_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM checks y WHERE y.id = x.check_id)
GROUP BY x.check_id
UNION ALL
SELECT 'transferred_points' AS table_name, 'foreign_key' AS rule, 'checking_peer' AS column_name, CAST(x.checking_peer AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM transferred_points x WHERE x.checking_peer IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.checking_peer)
GROUP BY x.checking_peer
UNION ALL
SELECT 'transferred_points' AS table_name, 'foreign_key' AS rule, 'checked_peer' AS column_name, CAST(x.checked_peer AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM transferred_points x WHERE x.checked_peer IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.checked_peer)
GROUP BY x.checked_peer
UNION ALL
SELECT 'friends' AS table_name, 'foreign_key' AS rule, 'peer_1' AS column_name, CAST(x.peer_1 AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM friends x WHERE x.peer_1 IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.peer_1)
GROUP BY x.peer_1
UNION ALL
SELECT 'friends' AS table_name, 'foreign_key' AS rule, 'peer_2' AS column_name, CAST(x.peer_2 AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM friends x WHERE x.peer_2 IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.peer_2)
GROUP BY x.peer_2
UNION ALL
SELECT 'recommendations' AS table_name, 'foreign_key' AS rule, 'peer' AS column_name, CAST(x.peer AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM recommendations x WHERE x.peer IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.peer)
GROUP BY x.peer
UNION ALL
SELECT 'recommendations' AS table_name, 'foreign_key' AS rule, 'recommended_peer' AS column_name, CAST(x.recommended_peer AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM recommendations x WHERE x.recommended_peer IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.recommended_peer)
GROUP BY x.recommended_peer
UNION ALL
SELECT 'xp' AS table_name, 'foreign_key' AS rule, 'check_id' AS column_name, CAST(x.check_id AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM xp x WHERE x.check_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM checks y WHERE y.id = x.check_id)
GROUP BY x.check_id
UNION ALL
SELECT 'time_tracking' AS table_name, 'foreign_key' AS rule, 'peer' AS column_name, CAST(x.peer AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM time_tracking x WHERE x.peer IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM peers y WHERE y.nickname = x.peer)
GROUP BY x.peer
