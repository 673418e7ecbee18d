-- Peers whose largest door state on 2024-01-15 is 1.
SELECT peer AS peer_nickname
FROM time_tracking
WHERE date = DATE '2024-01-15'
GROUP BY peer
HAVING max(state) = 1
