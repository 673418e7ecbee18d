-- Nulls per required column.
SELECT 'peers' AS table_name, 'not_null' AS rule, 'nickname' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM peers WHERE nickname IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'peers' AS table_name, 'not_null' AS rule, 'birthday' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM peers WHERE birthday IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'tasks' AS table_name, 'not_null' AS rule, 'title' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM tasks WHERE title IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'tasks' AS table_name, 'not_null' AS rule, 'max_xp' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM tasks WHERE max_xp IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'checks' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM checks WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'checks' AS table_name, 'not_null' AS rule, 'peer' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM checks WHERE peer IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'checks' AS table_name, 'not_null' AS rule, 'task' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM checks WHERE task IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'checks' AS table_name, 'not_null' AS rule, 'date' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM checks WHERE date IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'p2p' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM p2p WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'p2p' AS table_name, 'not_null' AS rule, 'check_id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM p2p WHERE check_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'p2p' AS table_name, 'not_null' AS rule, 'checking_peer' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM p2p WHERE checking_peer IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'p2p' AS table_name, 'not_null' AS rule, 'state' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM p2p WHERE state IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'p2p' AS table_name, 'not_null' AS rule, 'time' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM p2p WHERE time IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'verter' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM verter WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'verter' AS table_name, 'not_null' AS rule, 'check_id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM verter WHERE check_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'verter' AS table_name, 'not_null' AS rule, 'state' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM verter WHERE state IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'verter' AS table_name, 'not_null' AS rule, 'time' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM verter WHERE time IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'transferred_points' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM transferred_points WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'transferred_points' AS table_name, 'not_null' AS rule, 'checking_peer' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM transferred_points WHERE checking_peer IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'transferred_points' AS table_name, 'not_null' AS rule, 'checked_peer' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM transferred_points WHERE checked_peer IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'transferred_points' AS table_name, 'not_null' AS rule, 'points_amount' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM transferred_points WHERE points_amount IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'friends' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM friends WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'friends' AS table_name, 'not_null' AS rule, 'peer_1' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM friends WHERE peer_1 IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'friends' AS table_name, 'not_null' AS rule, 'peer_2' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM friends WHERE peer_2 IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'recommendations' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM recommendations WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'recommendations' AS table_name, 'not_null' AS rule, 'peer' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM recommendations WHERE peer IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'recommendations' AS table_name, 'not_null' AS rule, 'recommended_peer' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM recommendations WHERE recommended_peer IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'xp' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM xp WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'xp' AS table_name, 'not_null' AS rule, 'check_id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM xp WHERE check_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'xp' AS table_name, 'not_null' AS rule, 'xp_amount' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM xp WHERE xp_amount IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'time_tracking' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM time_tracking WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'time_tracking' AS table_name, 'not_null' AS rule, 'peer' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM time_tracking WHERE peer IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'time_tracking' AS table_name, 'not_null' AS rule, 'date' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM time_tracking WHERE date IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'time_tracking' AS table_name, 'not_null' AS rule, 'time' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM time_tracking WHERE time IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'time_tracking' AS table_name, 'not_null' AS rule, 'state' AS column_name, CAST(NULL AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM time_tracking WHERE state IS NULL HAVING count(*) > 0
