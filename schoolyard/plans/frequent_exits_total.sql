-- Exits per peer over the 30 days to 2024-08-31, at least 2.
SELECT peer, CAST(count(*) AS BIGINT) AS exits FROM time_tracking
WHERE state = 2 AND (DATE '2024-08-31' - date) < 30
GROUP BY peer HAVING count(*) >= 2
