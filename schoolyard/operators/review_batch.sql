-- A mixed batch in seq order: starts open checks; finishes attach to the latest
-- check of (peer, task), counting checks opened by earlier starts in the batch.
WITH cmd AS (SELECT DISTINCT seq, checked, checker, task, status, time FROM review_commands),
k AS (
  SELECT c.*,
         CASE WHEN c.status = 'Start' THEN
                CASE WHEN NOT EXISTS (SELECT 1 FROM peers p WHERE p.nickname = c.checked) THEN 'unknown_peer'
                     WHEN NOT EXISTS (SELECT 1 FROM peers p WHERE p.nickname = c.checker) THEN 'unknown_checker'
                     WHEN NOT EXISTS (SELECT 1 FROM tasks t WHERE t.title = c.task) THEN 'unknown_task' END
              WHEN c.status IN ('Success', 'Failure') THEN NULL
              ELSE 'bad_status' END AS pre
  FROM cmd c),
s AS (
  SELECT seq, checked, task,
         row_number() OVER (ORDER BY seq) + (SELECT coalesce(max(id), 0) FROM checks) AS new_check
  FROM k WHERE status = 'Start' AND pre IS NULL),
f AS (
  SELECT k.*,
         (SELECT max(x.id) FROM checks x WHERE x.peer = k.checked AND x.task = k.task) AS old_check,
         (SELECT max(s.new_check) FROM s WHERE s.checked = k.checked AND s.task = k.task AND s.seq < k.seq) AS opened
  FROM k),
j AS (
  SELECT f.*,
         CASE WHEN status IN ('Success', 'Failure') THEN
                CASE WHEN NOT EXISTS (SELECT 1 FROM peers p WHERE p.nickname = f.checker) THEN 'unknown_checker'
                     WHEN old_check IS NULL AND opened IS NULL THEN 'no_check' END
              ELSE pre END AS reason,
         CASE WHEN status = 'Start' THEN (SELECT s.new_check FROM s WHERE s.seq = f.seq)
              ELSE greatest(coalesce(old_check, opened), coalesce(opened, old_check)) END AS target
  FROM f),
r AS (SELECT seq, row_number() OVER (ORDER BY seq) AS rk FROM j WHERE reason IS NULL)
SELECT j.seq, j.checked, j.checker, j.task, j.status, j.time,
       CASE WHEN j.reason IS NULL THEN j.target END AS check_id,
       CAST(r.rk + (SELECT coalesce(max(id), 0) FROM p2p) AS BIGINT) AS p2p_id,
       CASE WHEN j.reason IS NULL AND j.status = 'Start' THEN DATE '2024-09-01' END AS date,
       j.reason
FROM j LEFT JOIN r ON r.seq = j.seq
