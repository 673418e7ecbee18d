-- XP, awards and distinct tasks per peer.
SELECT c.peer, CAST(sum(x.xp_amount) AS BIGINT) AS xp, CAST(count(*) AS BIGINT) AS awards,
       CAST(count(DISTINCT c.task) AS BIGINT) AS tasks
FROM xp x JOIN checks c ON c.id = x.check_id GROUP BY c.peer
