-- Key values held by two or more rows, per table.
SELECT 'peers' AS table_name, 'primary_key' AS rule, 'nickname' AS column_name, CAST(nickname AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM peers WHERE nickname IS NOT NULL GROUP BY nickname HAVING count(*) > 1
UNION ALL
SELECT 'tasks' AS table_name, 'primary_key' AS rule, 'title' AS column_name, CAST(title AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM tasks WHERE title IS NOT NULL GROUP BY title HAVING count(*) > 1
UNION ALL
SELECT 'checks' AS table_name, 'primary_key' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM checks WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'p2p' AS table_name, 'primary_key' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM p2p WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'verter' AS table_name, 'primary_key' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM verter WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'transferred_points' AS table_name, 'primary_key' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM transferred_points WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'friends' AS table_name, 'primary_key' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM friends WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'recommendations' AS table_name, 'primary_key' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM recommendations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'xp' AS table_name, 'primary_key' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM xp WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'time_tracking' AS table_name, 'primary_key' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM time_tracking WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
