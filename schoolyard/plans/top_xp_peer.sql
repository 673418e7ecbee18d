-- Largest XP total, ties to the smallest nickname.
SELECT c.peer, CAST(sum(x.xp_amount) AS BIGINT) AS xp
FROM xp x JOIN checks c ON c.id = x.check_id
GROUP BY c.peer ORDER BY xp DESC, c.peer LIMIT 1
