-- Finish commands: P2P result on the latest check of (peer, task), or a reason.
WITH cmd AS (SELECT DISTINCT seq, checked, checker, task, status, time FROM review_commands
             WHERE status IN ('Success', 'Failure')),
j AS (SELECT c.*,
             (SELECT max(k.id) FROM checks k WHERE k.peer = c.checked AND k.task = c.task) AS cid
      FROM cmd c),
k AS (SELECT j.*,
             CASE WHEN NOT EXISTS (SELECT 1 FROM peers p WHERE p.nickname = j.checker) THEN 'unknown_checker'
                  WHEN cid IS NULL THEN 'no_check' END AS reason
      FROM j),
r AS (SELECT seq, row_number() OVER (ORDER BY seq) AS rk FROM k WHERE reason IS NULL)
SELECT k.seq, k.checked, k.checker, k.task, k.status, k.time,
       CASE WHEN k.reason IS NULL THEN k.cid END AS check_id,
       CAST(r.rk + (SELECT coalesce(max(id), 0) FROM p2p) AS BIGINT) AS p2p_id,
       k.reason
FROM k LEFT JOIN r ON r.seq = k.seq
