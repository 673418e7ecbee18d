-- Finish commands that need an open review by the same reviewer on the latest check.
WITH cmd AS (SELECT DISTINCT seq, checked, checker, task, status, time FROM review_commands
             WHERE status IN ('Success', 'Failure')),
j AS (SELECT c.*,
             (SELECT max(k.id) FROM checks k WHERE k.peer = c.checked AND k.task = c.task) AS cid
      FROM cmd c),
k AS (SELECT j.*,
             CASE WHEN NOT EXISTS (SELECT 1 FROM peers p WHERE p.nickname = j.checker) THEN 'unknown_checker'
                  WHEN cid IS NULL THEN 'no_check'
                  WHEN NOT EXISTS (SELECT 1 FROM p2p x WHERE x.check_id = j.cid AND x.state = 'Start'
                                                         AND x.checking_peer = j.checker)
                    OR EXISTS (SELECT 1 FROM p2p x WHERE x.check_id = j.cid AND x.state IN ('Success', 'Failure'))
                  THEN 'not_open' END AS pre
      FROM j),
m AS (SELECT k.*,
             CASE WHEN pre IS NOT NULL THEN pre
                  WHEN row_number() OVER (PARTITION BY cid, pre IS NULL ORDER BY seq) > 1 THEN 'not_open'
             END AS reason
      FROM k),
r AS (SELECT seq, row_number() OVER (ORDER BY seq) AS rk FROM m WHERE reason IS NULL)
SELECT m.seq, m.checked, m.checker, m.task, m.status, m.time,
       CASE WHEN m.reason IS NULL THEN m.cid END AS check_id,
       CAST(r.rk + (SELECT coalesce(max(id), 0) FROM p2p) AS BIGINT) AS p2p_id,
       m.reason
FROM m LEFT JOIN r ON r.seq = m.seq
