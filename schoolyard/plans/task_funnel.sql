-- Per task: attempts, passed review, passed autotest, awarded, peers awarded.
SELECT c.task,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Success')) AS BIGINT) AS p2p_passed,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Success')) AS BIGINT) AS autotest_passed,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM xp x WHERE x.check_id = c.id)) AS BIGINT) AS awarded,
       CAST(count(DISTINCT c.peer) FILTER (WHERE EXISTS (SELECT 1 FROM xp x WHERE x.check_id = c.id)) AS BIGINT) AS peers_awarded
FROM checks c
GROUP BY c.task
