-- Start commands: new check and P2P Start ids, or the first failing rule.
WITH cmd AS (SELECT DISTINCT seq, checked, checker, task, status, time FROM review_commands WHERE status = 'Start'),
j AS (SELECT c.*,
             CASE WHEN NOT EXISTS (SELECT 1 FROM peers p WHERE p.nickname = c.checked) THEN 'unknown_peer'
                  WHEN NOT EXISTS (SELECT 1 FROM peers p WHERE p.nickname = c.checker) THEN 'unknown_checker'
                  WHEN NOT EXISTS (SELECT 1 FROM tasks t WHERE t.title = c.task) THEN 'unknown_task'
             END AS reason
      FROM cmd c),
r AS (SELECT seq, row_number() OVER (ORDER BY seq) AS rk FROM j WHERE reason IS NULL)
SELECT j.seq, j.checked, j.checker, j.task, j.time,
       CAST(r.rk + (SELECT coalesce(max(id), 0) FROM checks) AS BIGINT) AS check_id,
       CAST(r.rk + (SELECT coalesce(max(id), 0) FROM p2p) AS BIGINT) AS p2p_id,
       CASE WHEN r.rk IS NOT NULL THEN DATE '2024-09-01' END AS date,
       j.reason
FROM j LEFT JOIN r ON r.seq = j.seq
