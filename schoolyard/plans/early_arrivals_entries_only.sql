-- Peers with at least 10 entries before 09:00.
SELECT peer FROM time_tracking WHERE time < 32400000000 AND state = 1
GROUP BY peer HAVING count(*) >= 10 ORDER BY peer
