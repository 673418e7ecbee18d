-- One status row per check from its review, autotest and XP rows.
SELECT c.id, c.peer, c.task, c.date,
       EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Start') AS p2p_started,
       EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Success') AS p2p_success,
       EXISTS (SELECT 1 FROM p2p p WHERE p.check_id = c.id AND p.state = 'Failure') AS p2p_failure,
       EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Success') AS autotest_success,
       EXISTS (SELECT 1 FROM verter v WHERE v.check_id = c.id AND v.state = 'Failure') AS autotest_failure,
       CAST((SELECT count(*) FROM xp x WHERE x.check_id = c.id) AS BIGINT) AS xp_rows,
       CAST((SELECT sum(x.xp_amount) FROM xp x WHERE x.check_id = c.id) AS BIGINT) AS xp_total
FROM checks c
