-- Peers with at least 10 door records before 09:00.
SELECT peer FROM time_tracking WHERE time < 32400000000
GROUP BY peer HAVING count(*) >= 10 ORDER BY peer
