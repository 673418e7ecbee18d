-- Status values outside their allowed sets.
SELECT 'p2p' AS table_name, 'allowed_values' AS rule, 'state' AS column_name, CAST(state AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM p2p WHERE state IS NOT NULL AND state NOT IN ('Start', 'Success', 'Failure') GROUP BY state
UNION ALL
SELECT 'verter' AS table_name, 'allowed_values' AS rule, 'state' AS column_name, CAST(state AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM verter WHERE state IS NOT NULL AND state NOT IN ('Start', 'Success', 'Failure') GROUP BY state
UNION ALL
SELECT 'time_tracking' AS table_name, 'allowed_values' AS rule, 'state' AS column_name, CAST(state AS VARCHAR) AS bad_value, CAST(count(*) AS BIGINT) AS rows
FROM time_tracking WHERE state IS NOT NULL AND state NOT IN (1, 2) GROUP BY state
