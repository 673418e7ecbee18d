-- Every XP award of a check whose peer is a known peer.
SELECT c.peer, c.task, x.xp_amount AS xp
FROM xp x JOIN checks c ON x.check_id = c.id
WHERE c.peer IN (SELECT nickname FROM peers)
ORDER BY c.peer
