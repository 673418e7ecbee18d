-- Groups of rows equal in all columns but id.
SELECT 'p2p' AS table_name, min(id) AS first_id, CAST(count(*) AS BIGINT) AS copies
FROM p2p GROUP BY check_id, checking_peer, state, time HAVING count(*) >= 2
UNION ALL
SELECT 'verter', min(id), CAST(count(*) AS BIGINT)
FROM verter GROUP BY check_id, state, time HAVING count(*) >= 2
UNION ALL
SELECT 'time_tracking', min(id), CAST(count(*) AS BIGINT)
FROM time_tracking GROUP BY peer, date, time, state HAVING count(*) >= 2
